"""Column builders: every function here returns a ``pyspark.sql.Column``."""
