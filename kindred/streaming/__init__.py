"""Structured Streaming jobs: continuous scoring and incremental rating loads."""
