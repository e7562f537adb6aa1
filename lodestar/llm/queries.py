"""The corpus operators applied to whole tables: functions of a session and a folder of ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .decontamination import find_contamination
from .fingerprints import compare_with_edits
from .language_model import score_texts
from .mixing import mixture
from .packing import pack_documents
from .quality import quality_scores
from .sentence_dedup import remove_repeated_sentences
from .sharding import shard_slots
from .simhash_dedup import near_duplicate_classes
from .substring_dedup import remove_repeated_substrings
from .token_counts import count_tokens

VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and of an edited version, with their likeness."""
    return compare_with_edits(read_table(spark, base_dir, "documents"))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash and near-duplicate component of every document."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels."""
    return quality_scores(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def document_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probability of every document by the attention model and by word counts."""
    return score_texts(read_table(spark, base_dir, "documents"))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixture(read_table(spark, base_dir, "documents"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and where."""
    return find_contamination(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))


def repeated_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the sentences that repeat earlier text."""
    return remove_repeated_sentences(read_table(spark, base_dir, "documents"))


def document_token_counts(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Subword tokens of every document.  ``tokenizers`` is the vocabulary folder, by default $TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, base_dir, "documents"), os.path.join(folder, VOCABULARY))


def repeated_substrings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without long strings that occur elsewhere."""
    return remove_repeated_substrings(read_table(spark, base_dir, "documents"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shard and slot of every document."""
    return shard_slots(read_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Where the tokens of every document lie in sequences of 4096.  ``tokenizers`` as in ``document_token_counts``."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_table(spark, base_dir, "documents"), os.path.join(folder, PACKING_VOCABULARY))
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
                         F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
