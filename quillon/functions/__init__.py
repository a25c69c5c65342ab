"""Column expressions: each function takes and returns ``pyspark.sql.Column`` objects, so the
work stays inside Spark's generated code."""
