"""Batch jobs. Each takes a SparkSession and ``source``, the input table directory, and returns a DataFrame.

Jobs that write data also take ``output``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
