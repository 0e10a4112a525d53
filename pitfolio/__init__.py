"""Point-in-time portfolio analytics on Spark.

Cleans a monthly equity panel (returns and financial ratios), builds
look-ahead-free snapshots for every rebalance date at once, selects and
weights assets, and reports portfolio returns and risk statistics.  Every
step is a DataFrame-in, DataFrame-out transformation, so rebalance dates,
assets and parameter trials are all just key columns that Spark partitions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
