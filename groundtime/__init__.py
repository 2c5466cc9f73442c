"""Spark jobs for aircraft out-of-service data: ingest, correlate, review and report."""

__version__ = "0.1.0"
