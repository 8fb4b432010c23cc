"""Column expressions and schema helpers. Nothing in this package triggers a Spark job."""
