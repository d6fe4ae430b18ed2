"""Predefined jobs. Each takes a Spark session and the input table directory, and returns a DataFrame.

Jobs that persist their result write it to ``out_dir`` (by default, a new directory under
``spark.checkpoint.dir``) and return a DataFrame read back from that location.
"""
