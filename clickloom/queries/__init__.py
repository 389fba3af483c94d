"""Predefined queries that run the operators and jobs with their standard settings.

Each function takes a SparkSession and a data directory and returns a DataFrame. Those that run jobs
write to a new directory under ``spark.checkpoint.dir``. Where a result can be expressed in SQL, the
constant below the function holds the equivalent DuckDB query, and the tests compare the two.
"""
