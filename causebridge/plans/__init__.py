"""Idempotent jobs that read their inputs from storage and persist their results."""
