"""Structured Streaming forms of the jobs: landing feeds and writing summaries with checkpoints."""
