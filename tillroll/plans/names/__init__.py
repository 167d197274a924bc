"""Matching of spelling variants of the same product name."""
