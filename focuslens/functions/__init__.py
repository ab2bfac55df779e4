"""Column expressions: pure functions of columns, evaluated inside Spark's generated code."""
