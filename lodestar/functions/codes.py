"""Stock code cleaning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import trim_ws


def clean_code(code: Column) -> Column:
    """Trim white space and drop one leading exchange prefix SH, SZ or BJ in any case."""
    return F.regexp_replace(trim_ws(code), r"^(?i:SH|SZ|BJ)", "")


def is_six_digits(code: Column) -> Column:
    return F.coalesce(code.rlike(r"^[0-9]{6}$"), F.lit(False))
