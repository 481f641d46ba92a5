"""Runnable jobs.

Each job takes a SparkSession and ``data_dir``, the input table directory, and returns its result as a DataFrame.
Output is written to named subdirectories of ``output_dir``, which defaults to a new directory in the cluster's shared
storage. Each ``*_sql`` module provides the DuckDB reference queries used to test the corresponding job module.
"""
