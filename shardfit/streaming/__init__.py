"""Structured Streaming jobs. Table commits are versioned by batch ID, so restarts are idempotent."""
