"""commitlens: source-control activity analytics on Spark.

Loads raw repository and commit mirrors, keeps them current with keyed
upserts (batch or Structured Streaming), derives a small star schema (a
repository dimension, a daily activity fact and a commit message fact),
reports one contributor's weekly commits and share of all commits, and runs
data-quality checks for missing keys, duplicates, broken references,
implausible dates and load freshness.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
