"""Column expressions used inside the operators; all are Spark built-ins."""
