"""lodestar: batch and streaming text, graph and table analytics on Apache Spark.

Every job is a function over DataFrames that returns a DataFrame, so Catalyst
plans the whole pipeline; the ``plans`` package binds those functions to the
parquet tables of the novel corpus, the stock-news crawl, the sparse matrices,
the plane points and the shared retail/documents tables.
"""

__all__ = ["session"]
