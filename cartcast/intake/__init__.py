"""Ingestion of raw CSV exports, with per-record validation and quarantine of invalid records."""
