"""Column-expression builders. Everything here stays inside Spark's generated code."""
