"""Table-agnostic column expressions that compile to Spark's built-in functions."""
