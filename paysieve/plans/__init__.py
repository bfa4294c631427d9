"""Batch jobs.

Every job takes a SparkSession and the directory containing the input tables, and returns its
result as a DataFrame. Jobs that write output take an ``output_dir``, which defaults to a new
directory under ``spark.checkpoint.dir``.
"""
