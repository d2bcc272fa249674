"""Batch jobs. Each takes a SparkSession and the input data directory and returns a DataFrame.

Jobs that write output also take ``workspace``, the output directory. The ``*_sql`` modules provide
equivalent DuckDB SQL queries; the tests compare the results of the two.
"""
