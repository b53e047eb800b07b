"""Exact analyses of genres, movies, users and tags that build on the core metrics."""
