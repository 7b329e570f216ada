"""Restartable Structured Streaming jobs.

Each job reads incoming Parquet files from ``source``, writes to ``output``, checkpoints to
``progress``, and returns the started query. Unless ``continuous`` is set, it processes the
available data and then stops. When restarted with the same paths, it resumes from the checkpoint
without losing or duplicating input.
"""
