"""Readers: Parquet survey tables, delimited survey files and raw delivery lines."""
