"""Structured Streaming jobs that update tables as requests arrive.

Each module has a `start_*` function that starts a query on a live input directory, and a `stream_*`
job that replays an export through the same query and returns the final results.
"""
