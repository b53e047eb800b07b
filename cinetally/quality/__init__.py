"""Data quality checks: pre-run validation of exports and audits of the stored tables."""
