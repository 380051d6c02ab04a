"""Structured Streaming versions of the continuous governance jobs.

Sources are folders of Parquet files read in file order with declared
schemas.  Sinks are exactly-once: append-only results use the file sink with
its commit log; keyed tables use an upsert log written by ``foreachBatch``
that skips batches already committed, so a restart from the checkpoint
neither loses nor repeats output.
"""
