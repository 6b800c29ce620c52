"""Structured Streaming jobs: the batch jobs kept up to date as files arrive.

Every stream reads arriving Parquet files with a fixed schema, keeps its
progress in a checkpoint folder, and writes either through the exactly-once
file sink or through ``foreachBatch`` with writes keyed by batch id, of which
readers take the newest, so a replayed micro-batch counts once. No stream sets
a watermark: late rows count like any other.
"""
