"""Readers for stored tables, export files and saved reports."""
