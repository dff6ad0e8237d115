"""All jobs and reports, exposed as functions that take a SparkSession and a data directory.

The data directory holds the input tables as ``<table>.parquet``. Jobs that modify tables run against a temporary
store in the shared scratch directory, so the data directory is never written to. Queries expressible in SQL have
DuckDB reference SQL in an adjacent ``<QUERY_NAME>_SQL`` constant, which the tests use to verify their results.
"""
