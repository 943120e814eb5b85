"""Labels, feature rows, slices and train/test splits of scored pairs.

Two label rules exist.  The *decisive* rule keeps only pairs whose parcel score is
exactly 0 or 1 and labels them ``1 - score``.  The *floor* rule keeps every pair
and labels it ``floor(1 - score)`` (NULL as 0), which turns partial parcel matches
into negatives; labels outside {0, 1} are rejected before training.

Missing features follow a policy: ``zero`` (a NULL becomes 0, which reads as a
perfect match for a distance), ``mismatch`` (1 for distances, 0 for flags) or
``drop`` (rows with any NULL feature are removed).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkqa.session import materialize
from linkqa.functions.columns import complement_label, floor_label, is_decisive, keyed_train
from linkqa.spec import Characteristic

POLICIES = ("zero", "mismatch", "drop")


def _fill_value(c: Characteristic, policy: str) -> float:
    if policy == "zero":
        return 0.0
    # a mismatch is the opposite of the hit value: 1 for distances, 0 for flags
    return 1.0 if c.hit_score == 0.0 else 0.0


def feature_columns(features: Sequence[Characteristic], policy: str = "zero") -> list[Column]:
    """The features as doubles, in spec order, with NULLs filled by ``policy``."""
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    out = []
    for c in features:
        v = F.col(c.name).cast("double")
        if policy != "drop":
            v = F.coalesce(v, F.lit(_fill_value(c, policy)))
        out.append(v.alias(c.name))
    return out


def complete_features(features: Sequence[Characteristic]) -> Column:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c.name).isNotNull()
    return cond


def decisive_examples(
    pairs: DataFrame,
    label: Characteristic,
    features: Sequence[Characteristic],
    policy: str = "zero",
    keep: Sequence[str] = ("pair_id", "scored_at"),
) -> DataFrame:
    """Pairs with a decisive label score, labelled ``1 - score``, features filled."""
    score = F.col(label.name)
    df = pairs.where(is_decisive(score))
    if policy == "drop":
        df = df.where(complete_features(features))
    return df.select(*keep, complement_label(score).alias("label"), *feature_columns(features, policy))


def floor_examples(
    pairs: DataFrame,
    label: Characteristic,
    features: Sequence[Characteristic],
    policy: str = "zero",
    keep: Sequence[str] = ("pair_id", "scored_at"),
) -> DataFrame:
    """Every pair labelled ``floor(1 - score)``; labels outside {0, 1} rejected."""
    df = pairs.select(*keep, floor_label(label.name).alias("label"), *feature_columns(features, policy))
    if policy == "drop":
        df = df.where(complete_features(features))
    return df.where(F.col("label").isin(0.0, 1.0))


def feature_array(features: Sequence[Characteristic]) -> Column:
    return F.array(*[F.col(c.name) for c in features]).alias("features")


def first_by_key(df: DataFrame, n: int, keys: Sequence[str] = ("pair_id", "scored_at")) -> DataFrame:
    """The ``n`` distinct rows with the smallest ``keys`` (a repeatable small slice).

    Rows equal in ``keys`` are copies.  The keys alone are made distinct, which combines
    copies before the shuffle; of them each task keeps ``n``.  The rows of the ``n`` keys
    are then read in a second scan, and the slice is checkpointed.
    """
    keys = list(keys)
    first = df.select(*keys).distinct().orderBy(*keys).limit(n)
    same = None
    for k in keys:
        equal = df[k].eqNullSafe(first[k])
        same = equal if same is None else same & equal
    return materialize(df.join(F.broadcast(first), same, "left_semi").dropDuplicates(keys))


def keyed_sides(df: DataFrame, key: str = "pair_id", fraction: float = 0.6, seed: int = 11) -> Column:
    return F.when(keyed_train(key, fraction, seed), "train").otherwise("test")


def keyed_split(df: DataFrame, key: str = "pair_id", fraction: float = 0.6, seed: int = 11):
    """(train, test) by the keyed rule; independent of partitioning and row order."""
    flag = keyed_train(key, fraction, seed)
    return df.where(flag), df.where(~flag)


def random_sides(fraction: float = 0.6, seed: int = 11) -> Column:
    """'train' or 'test' at random; repeatable for the same data and partitioning."""
    return F.when(F.rand(seed) < fraction, "train").otherwise("test")
