"""Sinks: plain Parquet tables with idempotent loads, rewrites and exports."""
