"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. The functions of ``(spark, folder)``
beside them read ``<folder>/<table>.parquet`` and return one job's result.
"""
