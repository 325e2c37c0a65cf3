"""Readers for landing data and the catalog, and the Parquet sinks of the zones."""
