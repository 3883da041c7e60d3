"""Structured Streaming jobs.

Each `start_*` function takes streaming DataFrames and a folder for its tables and checkpoint, and returns the
running query. The matching `read_*` function returns the results so far. When restarted on the same folder, a job
resumes from its checkpoint without losing or duplicating data.
"""
