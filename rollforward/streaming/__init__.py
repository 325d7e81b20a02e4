"""Structured Streaming jobs.

Each ``start_*`` function takes a streaming DataFrame, a sink and ``StreamOptions``, and returns the running
query. All jobs resume from their checkpoint and handle replayed batches idempotently.
"""
