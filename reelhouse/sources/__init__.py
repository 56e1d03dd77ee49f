"""Readers: Parquet folders, zipped exports and CSV text."""
