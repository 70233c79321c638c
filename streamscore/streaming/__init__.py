"""Structured Streaming jobs: scoring, windowed aggregation, archiving, de-duplication.

Every job takes its input as a streaming DataFrame from
:mod:`streamscore.streaming.sources`, writes through an exactly-once file sink
with its own checkpoint, and returns the started ``StreamingQuery``.  Pass
``trigger={"availableNow": True}`` for a bounded run (backfills, tests) and a
processing-time trigger for a long-running one.
"""
