"""Structured Streaming jobs over landed-line feeds.

A feed is a folder of Parquet files of landed-line rows (line_id, source, path,
line_number, landed_at, line); each new file is a newly landed batch. Jobs read
it with ``readStream`` and remember processed files in their checkpoint.

Every micro-batch is written into its own ``batch_id=<n>`` folder with
overwrite, so a batch replayed after a failure replaces its earlier attempt
instead of adding to it. Results are read back by merging those folders.
"""
