"""Exact cut points in hash order, found by counting instead of sorting.

Every row has a position (a 48-bit hash) and a weight.  To cut a group where the weights
before the cut reach a wanted sum, count the weight below 256 evenly spaced probes, then
place the next 256 probes in the one interval that holds the cut, and so on.  Each pass
returns at most 256 sums for each cut, whatever the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POSITION_BITS = 48
PROBE_BITS = 8


def position(*columns: Column) -> Column:
    """Pseudo-random 48-bit position of a row; equal columns give equal positions."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - POSITION_BITS)


@dataclass
class Cut:
    """Rows before ``low`` weigh ``below``; those from ``low`` up to ``high`` weigh ``weight`` and hold the cut."""

    group: object
    wanted: float
    low: int = 0
    high: int = 1 << POSITION_BITS
    below: int = 0
    weight: int = 0
    rows: int = 0
    found: bool = False


def find_cuts(rows: DataFrame, wanted: list[tuple[object, float]], tolerance: float = 0.0) -> list[Cut]:
    """Find one cut for each (group, wanted sum).

    ``rows``: (group string or null, position, weight).  A cut is refined until its interval holds one row or one
    position, or no more than ``tolerance`` of weight.  A sum beyond the whole group is cut after its last row.
    """
    spark = rows.sparkSession
    cuts = [Cut(g, w) for g, w in wanted]
    for shift in range(POSITION_BITS - PROBE_BITS, -1, -PROBE_BITS):
        active = [c for c in cuts if not c.found]
        if not active:
            break
        outer = shift + PROBE_BITS
        # One row for each cut that is still open.
        table = spark.createDataFrame(sorted({(c.group, c.low >> outer) for c in active}, key=str),
                                      "_group string, _outer long")
        counted = (rows.join(F.broadcast(table), rows["group"].eqNullSafe(table["_group"])
                             & (F.shiftright(rows["position"], outer) == table["_outer"]))
                   .groupBy("_group", F.shiftright("position", shift).alias("probe"))
                   .agg(F.sum("weight").alias("weight"), F.count(F.lit(1)).alias("rows")).collect())
        bins: dict[tuple, list] = {}
        for r in counted:
            bins.setdefault((r["_group"], r["probe"] >> PROBE_BITS), []).append((r["probe"], r["weight"], r["rows"]))
        for c in active:
            for probe, weight, count in sorted(bins.get((c.group, c.low >> outer), [])):
                if c.below + weight > c.wanted:
                    c.low, c.high, c.weight, c.rows = probe << shift, (probe + 1) << shift, weight, count
                    c.found = count == 1 or weight <= tolerance
                    break
                c.below += weight
            else:
                c.low, c.weight, c.rows, c.found = c.high, 0, 0, True
    return cuts
