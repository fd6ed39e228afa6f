"""Predefined queries over a snapshot of the raw tables.

Each query takes a SparkSession and the folder containing the tables (see ``sources.tables``), and returns a
DataFrame. Queries that write output use a new folder under ``spark.checkpoint.dir``. Call the underlying job
directly to set the output path, the run date or any other option.

Each query module has a matching ``*_sql`` module with the DuckDB reference queries used by the tests.
"""
