"""Input tables: declared schemas, Parquet readers and the checked CSV reader."""
