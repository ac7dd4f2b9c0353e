"""Runnable jobs: each reads the stored tables under a folder and returns its result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the usual defaults.
Jobs that save a table or CSV write into ``out_dir`` when given, else into a fresh
folder under the session's shared folder (``spark.checkpoint.dir``).
"""
