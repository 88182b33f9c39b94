"""Sinks for keyed Parquet tables, the processing ledger, CSV exports and SQL databases."""
