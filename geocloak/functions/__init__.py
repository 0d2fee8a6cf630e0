"""Native column expressions that run in Spark's generated code, without a Python worker."""
