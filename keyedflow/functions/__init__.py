"""Column-level helpers: text splitting, strict number parsing, time buckets."""
