"""Input tables (Parquet) and delimited-text scan and export."""
