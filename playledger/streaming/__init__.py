"""Streaming jobs that update tables incrementally as Parquet files arrive in a folder.

Each entry point returns its running ``StreamingQuery``. A job restarted with the same checkpoint
resumes where it stopped. Results do not depend on arrival order or micro-batch boundaries.
"""
