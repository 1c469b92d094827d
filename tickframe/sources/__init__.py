"""Readers and writers at the edges: staged Parquet tables, landing CSV files
and recorded socket frames."""
