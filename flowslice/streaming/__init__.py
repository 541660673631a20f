"""Structured Streaming jobs over the live feeds.

Each job stores its output, state and checkpoint in one folder and resumes from it on restart.
The final result does not depend on how the feeds are split into micro-batches.
"""
