"""Core spending tables, their maintenance and their exports."""
