"""Core batch jobs: rating and tag metrics, their text reports, file ingestion and sampling."""
