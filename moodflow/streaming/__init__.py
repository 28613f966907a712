"""Structured Streaming jobs over landed feed files, restartable from their checkpoints."""
