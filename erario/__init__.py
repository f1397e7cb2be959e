"""A medallion lakehouse for municipal finance data, built from plain Spark jobs."""
