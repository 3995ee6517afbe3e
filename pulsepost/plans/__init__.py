"""Named queries and jobs: each composes operators over the tables of a data folder.

Every query function takes ``(spark, folder)`` where ``folder`` holds the
Parquet tables, and returns a DataFrame without collecting it.
"""
