"""Structured Streaming jobs: file pick-up and record scoring."""
