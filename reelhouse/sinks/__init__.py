"""Writers: processed Parquet snapshots, the catalogue table, landed files."""
