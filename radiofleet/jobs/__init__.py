"""Batch jobs that read input paths and write tables. Each is idempotent: rerunning it does not duplicate rows."""
