"""Structured Streaming jobs over incoming Parquet files.

Each ``start_*`` function returns its running query. Checkpoints are stored in the warehouse, so
calling the function again resumes the query. No job sets a watermark, because records can arrive
months late and none may be dropped.
"""
