"""Send reminders to a cohort and record the outcomes in the ledger and report."""
