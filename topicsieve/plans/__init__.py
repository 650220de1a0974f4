"""Predefined Spark jobs.

Most take ``(spark, data_dir)``, read the standard tables from ``data_dir`` and return a DataFrame.
Each ``*_sql`` module holds DuckDB SQL reference implementations of the corresponding module's
jobs, written directly from the textbook formulas; the tests compare the two.
"""
