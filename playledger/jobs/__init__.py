"""Batch entry points. Each takes a session and paths, and is safe to rerun if interrupted."""
