"""Structured Streaming versions of status ingestion and the hourly models.

Each query keeps its progress (source offsets and aggregation state) in a
checkpoint folder and writes through ``foreachBatch`` with writes that are
idempotent per micro-batch, so a query stopped at any point -- even during
a write -- resumes from its checkpoint without losing or repeating rows.
"""
