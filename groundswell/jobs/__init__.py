"""Batch jobs that update a store. Each is idempotent and safe to retry after a failure."""
