"""Batch jobs that maintain persisted tables: backfills, merges and rollups."""
