"""Current versions of keyed, append-only records.

Registries re-send and correct records; the current version of a key is its row
with the greatest ordering columns.  This is computed as a grouped ``max`` over a
struct, which Spark aggregates partially on the map side: a key with millions of
versions collapses to one row per input partition before the shuffle, so a hot
key never lands whole in one task (a window with ``row_number`` would sort every
version of the key in one task).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` columns.

    Remaining columns break exact ties, so the result never depends on row order.
    Identical rows count once.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in others if c not in order]
    winner = df.groupBy(*keys).agg(F.max(F.struct(*ordered)).alias("_w"))
    return winner.select(*[F.col(c) if c in keys else F.col("_w")[c].alias(c) for c in df.columns])


def distinct_rows(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Drop copies of rows that are identical by the table's promise on ``key``."""
    return df.dropDuplicates(list(key))
