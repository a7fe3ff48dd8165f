"""Batch jobs and reports. Each takes a SparkSession and the directory containing the input tables.

Jobs that write tables accept an ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
