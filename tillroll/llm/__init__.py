"""Operators that turn a table of documents into training data for language models.

Spark handles partitioning and shuffling; within each task, NumPy processes text in batches of a few megabytes.
"""
