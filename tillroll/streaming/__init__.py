"""Streaming jobs that incrementally update stored tables as uploads arrive.

Each job takes input streams and an output directory, processes the available data, and exits; a scheduler runs it
again later. The checkpoint is stored in the output directory, so an interrupted run resumes without data loss or
duplicates.

None of the jobs uses a watermark. Receipts can arrive months late and must still be counted, so state is never
evicted; it is stored on disk in RocksDB.
"""
