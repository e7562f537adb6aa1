"""Declared schemas and readers for the input tables.

Reading with a declared schema keeps jobs independent of footer inference and
fails fast when an upstream writer changes a type.  Each table is one parquet
dataset ``<base>/<name>.parquet``; Catalyst prunes columns and pushes filters
into the scan, so readers never select columns themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "books": "book_id INT, title STRING, pen_name STRING, first_year INT, volumes INT",
    "role_names": "role_id INT, book_id INT, name STRING, aliases ARRAY<STRING>, faction STRING, gender STRING",
    "listed_stocks": "stock_code STRING, short_name STRING, exchange STRING, industry STRING, listed_on DATE",
    "lexicon": "word STRING, polarity TINYINT, is_stop BOOLEAN, category STRING",
    "novel_lines": ("line_id BIGINT, book_id INT, file_name STRING, chapter_no INT, line_no INT, "
                    "text STRING, loaded_at TIMESTAMP_NTZ"),
    "stock_news": ("news_id BIGINT, stock_code STRING, headline STRING, source STRING, url STRING, "
                   "published_at TIMESTAMP_NTZ, crawled_at TIMESTAMP_NTZ"),
    "headline_labels": "news_id BIGINT, label TINYINT, annotator STRING, labeled_at TIMESTAMP_NTZ",
    "matrix_cells": "matrix STRING, row_idx BIGINT, col_idx BIGINT, value DOUBLE",
    "cluster_points": "point_id BIGINT, coords ARRAY<DOUBLE>, label STRING",
    "region": "r_regionkey INT, r_name STRING",
    "nation": "n_nationkey INT, n_name STRING, n_regionkey INT",
    "customer": "c_custkey BIGINT, c_name STRING, c_nationkey INT, c_acctbal DOUBLE, c_mktsegment STRING",
    "supplier": "s_suppkey BIGINT, s_name STRING, s_nationkey INT, s_acctbal DOUBLE",
    "part": ("p_partkey BIGINT, p_name STRING, p_brand STRING, p_type STRING, p_size INT, "
             "p_retailprice DOUBLE"),
    "orders": ("o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
               "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"),
    "lineitem": ("l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
                 "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
                 "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"),
    "events": "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>, label INT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


# Tables that grow with the data and feed per-row work (tokenizing, matching).
GROWING = {"novel_lines", "stock_news", "documents", "lineitem", "orders", "events", "matrix_cells",
           "cluster_points", "pages", "conversations"}


def read_table(spark: SparkSession, base_dir: str, name: str, spread_small: bool = True) -> DataFrame:
    """Read table ``name`` from ``base_dir`` with its declared schema.

    A growing table whose files yield fewer scan tasks than the cluster has cores
    (a single large row group, say) is spread round-robin first, so per-row work
    is not confined to a few tasks; large inputs already scan in many tasks and
    are left untouched.  Jobs that read many small slices of a table (one batch
    per day, say) pass ``spread_small=False``: a slice is too small to need it.
    """
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(base_dir, name))
    if spread_small and name in GROWING:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartition to the default parallelism when the scan has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def stream_table(spark: SparkSession, path: str, name: str, files_per_trigger: int = 1) -> DataFrame:
    """Read a folder of parquet files of table ``name`` as a stream, oldest file first."""
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(path))
