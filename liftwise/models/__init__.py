"""Statistical models of conversion, retention and revenue.

Spark aggregates users into summary statistics whose size is independent of the user count.
Parameters are fitted to those statistics, and scoring uses native Spark expressions.
"""
