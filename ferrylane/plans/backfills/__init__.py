"""Idempotent, restartable backfills of new columns in large tables."""
