"""DataFrame operators: deduplication, version ranges, surrogate keys,
lookups and data-quality checks."""
