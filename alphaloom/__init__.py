"""alphaloom: multi-factor equity research on Spark.

The package turns vendor daily bars and trade prints into clean panels,
per-symbol factors, per-date scores, ranked holdings and backtest metrics.
Every operator takes and returns Spark DataFrames (or Columns) and never
collects data to the driver, so the same code runs on a laptop and on a
cluster.

Layout:

* ``functions``  – column expressions (parsing, safe arithmetic, labels)
* ``sources``    – readers and writers (Parquet stages, CSV extracts, reports)
* ``operators``  – DataFrame operators (cleaning, factors, scoring, backtest, …)
* ``plans``      – composite jobs wired from the operators, one per report
* ``streaming``  – Structured Streaming versions of the feed jobs
"""

__version__ = "0.1.0"
