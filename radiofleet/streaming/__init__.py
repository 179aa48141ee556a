"""Structured Streaming jobs whose results are independent of micro-batch boundaries, arrival order and restarts."""
