"""Idempotent batch jobs that keep persistent tables up to date."""
