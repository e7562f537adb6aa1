"""The whole pipeline over the small copy of the tables with nulls and repeated rows."""

import os

import corpus_pipeline
from lodestar.sources.tables import read_table


def test_pipeline_returns_whole_documents_in_shards(spark, data_dir):
    base = os.path.join(data_dir, "odd")
    docs = read_table(spark, base, "documents")
    given = {tuple(r) for r in docs.collect()}
    rows = corpus_pipeline.run(spark, base).collect()
    assert rows and {tuple(r)[:len(docs.columns)] for r in rows} <= given
    kept = {(r.doc_id, r.text) for r in rows}
    assert len(kept) == len({text for _, text in kept}) < len(given)
    sizes = {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + len((r.text or "").encode()) + 1
    assert set(sizes) == set(range(16)) and max(sizes.values()) < 2 * min(sizes.values())
