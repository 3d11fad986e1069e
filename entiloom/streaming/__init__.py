"""Structured Streaming jobs over shard files, answers and trainer logs.

Every job reads a folder of parquet files with a schema fixed up front,
keeps its progress (and any keyed state) in a checkpoint folder and writes
to a sink that tolerates a replayed micro-batch: each attempt of a batch
goes to a new folder under the batch id, and readers keep one attempt per
batch.
"""
