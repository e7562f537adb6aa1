"""Exactly-once micro-batch sinks backed by versioned stores.

Micro-batch ``b`` writes version ``b + 1`` of the store, computed from version
``b`` (or the newest committed version below it).  Spark replays a micro-batch
after a failure with the same id and data, so the replay rewrites the same
version and nothing is applied twice; a micro-batch whose version is already
committed is skipped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from ..sources.versioned import VersionedStore


def versioned_batch_writer(store: VersionedStore,
                           merge: Callable[[DataFrame, dict[str, DataFrame] | None, int], dict[str, DataFrame]],
                           tables: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function applying ``merge(batch, previous tables, batch_id)`` exactly once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        committed = store.latest()
        if committed is not None and committed >= version:
            return
        previous = None
        if committed is not None:
            previous = {name: store.read(name, committed) for name in tables}
        store.commit(version, merge(batch, previous, batch_id), note=str(batch_id))

    return write


def run_until_done(writer) -> None:
    """Start a stream with an available-now trigger and wait until it has drained its source."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
