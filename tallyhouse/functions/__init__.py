"""Native column expressions that take column names and run in Spark's generated code."""
