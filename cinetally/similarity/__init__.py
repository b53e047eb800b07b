"""Similarity analysis: similar movies, near-duplicate accounts and frequent itemsets of likes."""
