"""Runnable queries and jobs.

Each is a function of ``(spark, data_dir)`` that reads the input tables in ``data_dir`` and returns a
DataFrame. Those that also write files accept ``output_dir``, which defaults to a new directory under
``spark.checkpoint.dir``.
"""
