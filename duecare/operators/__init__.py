"""DataFrame transformations for cohort selection, and the join helpers they use."""
