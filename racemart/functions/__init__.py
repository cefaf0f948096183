"""Column expressions: each function takes and returns ``pyspark.sql.Column`` objects."""
