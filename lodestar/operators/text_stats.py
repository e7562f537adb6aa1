"""Term statistics over (document, term, tf) postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tfidf(postings: DataFrame, n_docs: int, term: str = "term", tf: str = "tf") -> DataFrame:
    """Add ``df`` and ``score = tf * ln(n_docs / df)`` to one-row-per-(document, term) postings.

    Adaptive execution broadcasts the document frequencies while they are small and
    otherwise splits the partitions of common terms.
    """
    # Summing tf >= 1 instead of counting rows keeps tf in the plan, so both sides of the join read one shuffle.
    df = postings.groupBy(term).agg(F.sum((F.col(tf) >= 1).cast("long")).alias("df"))
    joined = postings.join(df, term)
    return joined.withColumn("score", F.col(tf) * F.log(F.lit(float(n_docs)) / F.col("df")))
