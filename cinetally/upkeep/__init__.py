"""Incremental maintenance of stored tables and aggregates as new exports and deliveries arrive."""
