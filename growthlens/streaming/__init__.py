"""Structured Streaming jobs for uploads, pose results and frame heights."""
