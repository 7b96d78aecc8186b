"""Query jobs: each takes ``(spark, tables_dir)`` and returns a lazy DataFrame.

A job reads the tables it needs from ``tables_dir`` (a folder of Parquet
tables named after the shop tables) and composes operators. Jobs that must
write tables take an output folder as well; their plain form writes below the
session's checkpoint folder.
"""
