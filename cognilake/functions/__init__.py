"""Column-expression building blocks: payload parsing, array statistics and distribution functions.

Everything here returns a ``pyspark.sql.Column`` built from Spark's own functions, so it runs
inside whole-stage code generation with no Python in the task.
"""
