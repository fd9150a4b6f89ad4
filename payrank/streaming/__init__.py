"""Structured Streaming jobs over landing folders of Parquet files.

Every job reads its landing folder as a file stream (oldest file first, one file per
micro-batch by default), keeps its progress and state in a checkpoint folder, and
writes each micro-batch's output exactly once: a batch folder is committed by a move
and skipped if the same batch is replayed after a restart.  ``run`` drains what has
landed (``availableNow``) and returns.
"""
