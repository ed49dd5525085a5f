"""Structured Streaming jobs: ingest, upsert, and counters kept current.

Every job takes a checkpoint folder; progress, state and sink commits live
there, so a stopped job resumes where it left off without losing or repeating
input. Sinks are either Spark's exactly-once file sink or a ``foreachBatch``
writer that is idempotent per epoch.
"""
