"""Structured Streaming jobs: CSV ingest, summary refresh and invoice upsert.

All three write through ``foreachBatch`` into locations keyed by the micro-batch
id, so a batch that Spark replays after a failure replaces its own output instead
of adding to it; the checkpoint records which input files and batches are done.
"""
