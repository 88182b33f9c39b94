"""Data sources: Parquet tables, workbook folders, arrival events, and workbook decoding."""
