"""Readers for the landed feeds: Parquet tables, CSV file families and JSON API responses."""
