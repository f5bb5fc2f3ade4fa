"""Scans and sinks: raw tables with declared schemas, layered Parquet datasets, exports."""
