"""Composite jobs: the research chain and the reports built on it.

Each report function takes a SparkSession and the folder holding the input
tables (one ``<name>.parquet`` per table) and returns a lazy DataFrame.
Where a report can be stated in plain SQL, the SQL sits beside it as a
module constant; the tests run it in DuckDB over the same tables.
"""
