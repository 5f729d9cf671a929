"""Jobs: each function takes ``(spark, base)``, reads the tables under ``base`` and returns a DataFrame."""
