"""Incremental processing.

``daily_runs``: the daily schedule on Structured Streaming (checkpointed triggers, state-store
dedup, two sinks per batch, exactly-once fact appends). ``replay``: the same outcomes as one
batch plan, for backfills.
"""
