"""Batch jobs, one package per domain.

In each package, `queries.py` runs the jobs on a directory of tables, and the `.sql` files provide reference
implementations in DuckDB SQL. The other modules contain the transformations, which take and return DataFrames.
"""
