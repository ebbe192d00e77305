"""The jobs. Each takes ``(spark, tables_dir)`` plus optional output locations and returns a
DataFrame; jobs with a write step return what they read back."""
