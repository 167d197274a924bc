"""Sinks for stored tables, CSV exports and the spending sheet. None of them deletes earlier output."""
