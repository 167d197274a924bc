"""Shelf prices derived from receipts."""
