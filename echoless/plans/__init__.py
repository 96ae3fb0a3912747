"""Predefined jobs and reports over a directory of captured topics and tables.

Every plan is a function of ``(spark, data_dir)`` that returns a DataFrame. A plan that writes
topics, tables or checkpoints puts them in a new directory under ``spark.checkpoint.dir``.
"""
