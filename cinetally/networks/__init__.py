"""Iterative graph algorithms on the user-movie network."""
