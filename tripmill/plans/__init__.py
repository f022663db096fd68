"""Batch ETL jobs. Each is safe to rerun, including after an interruption."""
