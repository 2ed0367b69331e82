"""The jobs: one function of (spark, data_dir) per result, with DuckDB statements beside them."""
