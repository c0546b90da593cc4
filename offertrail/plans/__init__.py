"""Batch jobs, grouped by data layer or analysis topic.

Each job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write
tables also take an output directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
