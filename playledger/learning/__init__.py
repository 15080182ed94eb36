"""Models trained on the listening history and its metadata."""
