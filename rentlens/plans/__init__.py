"""Named queries. Each takes a SparkSession and a directory of Parquet tables and returns a DataFrame.

Each module lists its queries in ``__all__``, which the CLI uses to discover them.

Queries that write tables, models or reports use their own scratch store. To persist those
outputs, call the corresponding function in ``rentlens.jobs`` with an explicit store.
"""
