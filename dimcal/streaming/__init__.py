"""Structured Streaming jobs: the exactly-once insert log and the streaming type 2 load."""
