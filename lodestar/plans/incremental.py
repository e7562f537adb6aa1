"""Incremental jobs: merge newly loaded rows into stored state so it equals a full rebuild.

Each store keeps the merged table and the ids of the input rows already
applied, committed together as one version.  Merges write in proportion to the batch.  A batch is reduced to rows whose
ids are not yet applied, so merging the same batch twice adds nothing, and a
merge stopped half way is simply redone from the last committed version.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import latest_per_key
from ..session import work_dir
from ..sources.merge_log import MergeLog
from ..sources.tables import read_table
from ..sources.versioned import VersionedStore
from .corpus import raw_lines
from .news import NEWS_COLUMNS, raw_news
from .roles import cooccurrence, line_mentions
from .novel import line_words

CUTOFF = "2026-03-16 00:00:00"


def _merge_lines(log: MergeLog, batch: DataFrame, table: str, counted, merge) -> int:
    """Add ``counted`` of the lines of ``batch`` that no earlier batch held; returns the committed version."""
    applied = log.stored("line_ids")
    fresh = batch if applied is None else batch.join(applied, "line_id", "left_anti")
    version = (log.latest() or 0) + 1
    log.append(version, {table: (counted(fresh), merge), "line_ids": (fresh.select("line_id").distinct(), lambda ids: ids)})
    return version


# ---------------------------------------------------------------- inverted index

def postings_of(lines: DataFrame) -> DataFrame:
    """(word, file_name, n) postings of the given raw lines."""
    return line_words(lines, "file_name").groupBy("word", "file_name").agg(F.count(F.lit(1)).alias("n"))


def _add_postings(postings: DataFrame) -> DataFrame:
    return postings.groupBy("word", "file_name").agg(F.sum("n").alias("n"))


def merge_postings(log: MergeLog, batch: DataFrame) -> int:
    """Add the postings of the not-yet-indexed lines of ``batch``; returns the committed version."""
    return _merge_lines(log, batch, "postings", postings_of, _add_postings)


def stored_postings(log: MergeLog) -> DataFrame:
    """(word, file_name, n) of all lines merged so far."""
    return _add_postings(log.stored("postings"))


def inverted_index_incremental(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF,
                               out_dir: str | None = None) -> DataFrame:
    """Index lines loaded before ``cutoff``, then merge the later lines into the stored index."""
    log = MergeLog(spark, out_dir or work_dir(spark, "inverted_index_incremental"))
    lines = raw_lines(spark, base_dir)
    when = F.lit(cutoff).cast("timestamp_ntz")
    if log.latest() is None:
        merge_postings(log, lines.filter(F.col("loaded_at") < when))
    merge_postings(log, lines.filter(F.col("loaded_at") >= when))
    return stored_postings(log)


# ---------------------------------------------------------------- role network edges

def _add_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("role_a", "role_b", "book_id").agg(F.sum("lines").alias("lines"))


def merge_pairs(log: MergeLog, batch: DataFrame, roles: DataFrame) -> int:
    """Add co-occurrence counts of the not-yet-counted lines of ``batch``."""
    return _merge_lines(log, batch, "pairs", lambda lines: cooccurrence(line_mentions(lines, roles)), _add_pairs)


def stored_pairs(log: MergeLog) -> DataFrame:
    """(role_a, role_b, book_id, lines) of all lines merged so far."""
    return _add_pairs(log.stored("pairs"))


def role_network_incremental(spark: SparkSession, base_dir: str, cutoff: str = CUTOFF,
                             out_dir: str | None = None) -> DataFrame:
    """Count co-occurrences on lines before ``cutoff``, then merge the later lines into the edge table."""
    log = MergeLog(spark, out_dir or work_dir(spark, "role_network_incremental"))
    lines = raw_lines(spark, base_dir)
    roles = read_table(spark, base_dir, "role_names")
    when = F.lit(cutoff).cast("timestamp_ntz")
    if log.latest() is None:
        merge_pairs(log, lines.filter(F.col("loaded_at") < when), roles)
    merge_pairs(log, lines.filter(F.col("loaded_at") >= when), roles)
    return stored_pairs(log)


# ---------------------------------------------------------------- news upsert

# A merge writes only its batch (a delta); every COMPACT_EVERY-th version folds the
# deltas into a new full table, so a merge costs the batch, not the table, and a
# reader never combines more than COMPACT_EVERY - 1 deltas with the last full table.
COMPACT_EVERY = 16


def stored_news(store: VersionedStore) -> DataFrame | None:
    """The news table as of the store's latest version: last full table plus later deltas, latest crawl per id."""
    last = store.latest()
    if last is None:
        return None
    parts = []
    version = last
    while version >= 1:
        if store.has("news", version):
            parts.append(store.read("news", version))
            break
        parts.append(store.read("delta", version))
        version -= 1
    merged = parts[0]
    for part in parts[1:]:
        merged = merged.unionByName(part)
    return latest_per_key(merged.select(*NEWS_COLUMNS), ["news_id"], ["crawled_at"])


def upsert_latest(store: VersionedStore, batch: DataFrame, note: str) -> int:
    """Merge ``batch`` into the stored news table: a row replaces the stored one only if crawled later.

    Merging is by news_id on read (``stored_news``): the later crawl of an id wins
    and identical copies collapse, so applying a batch twice or in another order
    gives the same table.
    """
    version = (store.latest() or 0) + 1
    # The batch is stored as it came: readers and compactions pick the latest crawl
    # per id anyway, so a delta needs no shuffle of its own.
    delta = batch.select(*NEWS_COLUMNS)
    if version % COMPACT_EVERY == 0:
        current = stored_news(store)
        full = delta if current is None else latest_per_key(current.unionByName(delta), ["news_id"], ["crawled_at"])
        store.commit(version, {"news": full}, note)
    else:
        store.commit(version, {"delta": delta}, note)
    return version


def news_latest_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the crawl, one calendar day of ``crawled_at`` per batch in day order, to a table keyed by news_id.

    The day of the last applied batch is stored with each version, so a restarted
    run resumes after it instead of applying a batch twice.
    """
    store = VersionedStore(spark, out_dir or work_dir(spark, "news_latest_upsert"))
    news = read_table(spark, base_dir, "stock_news", spread_small=False)
    # One row per crawl day: the batch list is as long as the calendar, not the data.
    days = [r["_day"] for r in news.select(F.to_date("crawled_at").alias("_day")).distinct().orderBy("_day").collect()]
    last = store.latest()
    done = store.note(last) if last is not None else None
    for day in days:
        if done is not None and day.isoformat() <= done:
            continue
        # A range on crawled_at itself reaches the parquet scan, so a day's batch reads
        # only the row groups whose crawl times overlap it.
        start = F.lit(day.isoformat()).cast("timestamp_ntz")
        end = F.lit((day + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
        upsert_latest(store, news.filter((F.col("crawled_at") >= start) & (F.col("crawled_at") < end)),
                      day.isoformat())
    table = stored_news(store)
    if table is None:
        return spark.createDataFrame([], raw_news(spark, base_dir).schema)
    return table.select(*NEWS_COLUMNS)




# Reference SQL (DuckDB) for the upserted news table: the latest crawl of every news_id.
NEWS_LATEST_SQL = r"""
SELECT news_id, arg_max(stock_code, crawled_at) AS stock_code, arg_max(headline, crawled_at) AS headline,
       arg_max(source, crawled_at) AS source, arg_max(url, crawled_at) AS url,
       arg_max(published_at, crawled_at) AS published_at, max(crawled_at) AS crawled_at
FROM stock_news GROUP BY news_id
"""
