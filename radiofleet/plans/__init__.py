"""Predefined queries. Each takes a SparkSession and a data directory (see ``sources.tables``) and returns a DataFrame.

Queries that run a job or a stream use a new scratch directory, so they leave no persistent output. Where a query can
be expressed in SQL, ``sql/<query>.sql`` holds a DuckDB reference implementation, and the tests check that both agree.
"""
