"""Structured Streaming jobs over the live feed.

Each job reads a table as a file stream, processes all available files, and returns its output table.
The checkpoint is stored in the output folder, so the next run with that folder processes only new files
and an interrupted run resumes without data loss or duplicates.

Sessions never close and records may arrive days late, so the jobs set no watermark. They keep state small
by filtering and aggregating ahead of stateful operators, and store it on disk in RocksDB.
"""
