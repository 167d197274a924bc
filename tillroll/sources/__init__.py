"""Readers for input tables, landing directories, both stores' receipt files and the keyword dictionary."""
