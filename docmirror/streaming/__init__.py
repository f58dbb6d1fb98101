"""Continuous forms of the jobs, on Structured Streaming.

Every stream reads a folder of arriving Parquet files with an explicit
schema and handles each micro-batch with ``foreachBatch``. A batch's effects
are committed to a warehouse under a key made of the batch id, so when Spark
replays a batch after a failure (it does so with the same id and the same
rows), the batch is recognised as committed and not applied twice. Spark's
own checkpoint, in the warehouse folder, lets a stopped stream resume where
it left off.
"""
