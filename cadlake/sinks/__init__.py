"""Writers: Parquet with a fallback location, month-partitioned Gold, the
CSV sample and the exported asset set."""
