"""kartwheel: Spark jobs for an online shop's catalog, orders, accounts and reports.

Every operator is a function from DataFrames to DataFrames built with the
public PySpark API, so Catalyst plans the joins, aggregations and scans.
Query-level jobs taking ``(spark, tables_dir)`` live in :mod:`kartwheel.plans`.
"""

__version__ = "0.1.0"
