"""Input table readers and storage for persisted tables."""
