"""Row-level rules, each returned as a Spark SQL expression string."""
