"""Structured Streaming jobs over the record stream.

The collector lands stream records as Parquet files in a folder; each job
reads that folder as a stream (``read_records``), keeps its progress and
state in a checkpoint folder, and writes through ``foreachBatch`` with
writes keyed by the batch id or by the row key, so a batch replayed after a
restart replaces its own output instead of adding to it.
"""
