"""Structured Streaming jobs.

``start_NAME(events, output, ...)`` takes streaming DataFrames of events and returns its running
queries. When restarted with the same output, it resumes without losing or duplicating rows.
``stream_NAME(spark, data_dir)`` replays stored logs through that job and returns its final result.

All state is kept in Spark's state store. Built-in operators handle counts, rankings, deduplication, click
counters and the band join; stateful functions handle the order-dependent rules (see ``state``).
"""
