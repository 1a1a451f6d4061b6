"""Batch jobs to ingest delays, ingest alerts, publish reports, or run all three in sequence."""
