"""Structured Streaming jobs.

Each job reads a folder of arriving Parquet files with a declared schema,
keeps its progress and state in a checkpoint folder, and writes to a sink
that tolerates a replayed micro-batch, so a stopped job restarts from its
checkpoint without losing or doubling anything.
"""
