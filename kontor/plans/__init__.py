"""End-to-end jobs: each takes ``(spark, location)`` plus optional parameters and returns a DataFrame."""
