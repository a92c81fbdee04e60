"""Structured Streaming jobs: call ingest and summary, log relay, and the
live rating recommender.

Stateful results are kept replay-safe without a transactional table format:
each micro-batch is stored as a committed attempt of its own, of which readers
take the newest, so a replayed batch replaces its earlier output, and readers
resolve the newest row per key. Every stage that depends on earlier batches reads them "as of before this
batch", so a replay after a partial failure computes the same output.
"""
