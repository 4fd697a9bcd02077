"""Row-level rules. Each function takes and returns Spark SQL expression strings."""
