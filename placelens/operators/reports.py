"""Inspection helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, n: int, order: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows by ``order`` (ascending, nulls first): a bounded extract.

    Planned as a top-k (``TakeOrderedAndProject``): each task keeps its own
    ``n`` best rows, so no full sort or shuffle of the table happens.
    """
    out = df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)
    return out.select(*cols) if cols else out
