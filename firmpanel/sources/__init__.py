"""Storage I/O: downloads, XML, Parquet tables and the shared scratch directory."""
