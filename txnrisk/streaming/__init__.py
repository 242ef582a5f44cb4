"""Structured Streaming jobs: incremental ingestion, hourly counts, customer RFM and request scoring.

Every stream is checkpointed below the shared working folder and writes each
micro-batch idempotently (a replayed batch overwrites its own output), so a
stopped or failed query resumes without losing or repeating rows.
"""
