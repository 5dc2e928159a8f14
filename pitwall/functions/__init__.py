"""Column expressions for the racing data, all built from Spark built-ins."""

