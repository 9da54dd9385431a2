"""Idempotent end-to-end jobs that read tables, chain operators and write results."""
