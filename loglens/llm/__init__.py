"""Operators that prepare text corpora for training language models.

Each module holds one operator, with an interface of its own, and a ready-to-run
job ``(spark, data_dir) -> DataFrame`` over the stored tables.
"""
