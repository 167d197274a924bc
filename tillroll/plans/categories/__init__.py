"""Applying, editing and reviewing the keyword dictionary."""
