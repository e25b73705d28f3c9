"""Structured Streaming versions of the ingest jobs.

Deliveries land as Parquet files in a folder; each job reads that folder as
a stream and keeps an output current.  Progress is checkpointed, and every
output is written so that a micro-batch replayed after a restart replaces
its own earlier attempt instead of adding to it.
"""
