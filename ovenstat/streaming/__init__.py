"""Structured Streaming jobs: incremental cleaning, merging, validation and counts.

Every job keeps its progress (offsets, commits and any aggregation state) in a
checkpoint folder of the dataset's table store, so a stopped job restarted
from that folder neither loses nor repeats input.  Sinks are exactly-once:
the Parquet file sink with its commit log, or ``foreachBatch`` writes that
are idempotent per batch.
"""
