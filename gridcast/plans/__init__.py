"""Named jobs over the raw grid exports: cleaning, warehouse, questions, features and forecasts.

Each ``*_sql.py`` module holds DuckDB statements of the same results, used by the tests.
"""
