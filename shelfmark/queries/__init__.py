"""Predefined queries over a warehouse folder. Each takes `(spark, warehouse)` and returns a DataFrame.

Queries that run a job write to a new scratch folder; call the job directly to choose the output location.
A `<QUERY>_SQL` constant next to a query is its reference implementation in plain DuckDB SQL. It is not
optimised for scale, and the tests check that the query returns the same result.
"""
