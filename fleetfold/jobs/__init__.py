"""Job entry points.

A job takes a SparkSession and a data folder and returns its result as a DataFrame. Jobs that write
tables also take an ``output_dir``, by default a new folder under ``spark.checkpoint.dir``, and
return the data read back from it. Jobs that depend on rules or targets take a ``policy``.
"""
