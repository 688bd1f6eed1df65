"""Ready-made queries: each is a function of a session and a folder that holds the input tables.

Queries that write do so in a new scratch folder and return what they read back. Where SQL can state a query's
result, a `<NAME>_SQL` constant beside it does, in DuckDB's dialect, and the tests compare the two.
"""
