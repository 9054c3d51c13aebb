"""DataFrame operators of the research chain.

Operators are pure functions from DataFrames to a DataFrame; none of them
triggers a Spark action.  Per-symbol work uses windows partitioned by
symbol (one symbol's history is bounded by the number of trading days),
per-date work uses windows or aggregates keyed by date (bounded by the
universe size), and portfolio series are one row per date.
"""
