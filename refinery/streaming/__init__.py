"""Incremental and streaming jobs: exactly-once appends and keyed upserts."""
