"""runlens: experiment analytics on Spark.

Tables that surround machine-learning benchmark runs (run ledgers, leaderboard
documents, artifact listings, monitor events, corpora and judgements) are read
as DataFrames and answered with Spark SQL plans that scale with the data.

Layout:
  functions/  column-expression helpers (text cleaning, state vocabulary, parsing)
  sources/    table readers and sinks
  operators/  DataFrame -> DataFrame building blocks, one module per area
  plans/      ready-made jobs taking (spark, table_dir) and returning a DataFrame
  streaming/  Structured Streaming versions of the rolling ledger and run monitor
"""

__all__ = ["session"]
