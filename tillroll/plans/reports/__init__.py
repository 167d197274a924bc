"""Household and store spending reports."""
