"""Batch jobs.

Each job is a function that takes ``(spark, data_dir)``, reads the stored tables and returns a DataFrame. Jobs that
write output also take an ``output_dir``, which defaults to a new directory per run under ``spark.checkpoint.dir``.
The ``sql`` directory contains reference queries that the tests compare job results against.
"""
