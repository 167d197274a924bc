"""Ingestion of uploaded files into spending rows: routing, validation, parsing and the scheduled run."""
