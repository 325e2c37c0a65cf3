"""Jobs: zone builds, landing ingest, audits, analyses and release copies.

Functions named after a table take DataFrames and return the table's rows.
Functions named after a job take ``(spark, folder)``, read the landing tables
stored as ``<folder>/<table>.parquet`` and return the job's result.
"""
