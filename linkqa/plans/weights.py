"""Match weights without labels: how strongly each comparison speaks for or against a match.

The scored pairs are taken for a mixture of matches and non-matches within which the comparisons are
independent (Fellegi and Sunter, "A theory for record linkage", 1969). Only the number of pairs with
each pattern of agreement matters, so the pairs are counted once in Spark; there are at most a few
hundred patterns, whatever the number of pairs. Expectation maximisation over them finds the shares.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.plans.ingest import current_pairs
from linkqa.session import fresh_path
from linkqa.sources.tables import read_table
from linkqa.spec import RATIO_COLUMNS

PARCEL = "apn_lev_ratio_score"
LEVELS = {**{c: ["agree", "differ"] for c in RATIO_COLUMNS}, "date": ["exact", "interval", "none"]}
STARTS, MOST_STEPS = 20, 200_000


def agreement_levels() -> dict[str, Column]:
    """The level of each comparison, NULL where the pair can't be compared."""
    exact, near = F.col("date_exact_match"), F.col("date_interval_match")
    date = F.when(exact.isNull() | near.isNull(), None).when(exact == 1, "exact").when(near == 1, "interval").otherwise("none")
    ratios = {c: F.when(F.col(c) == 0, "agree").when(F.col(c).isNotNull(), "differ") for c in RATIO_COLUMNS}
    return {**ratios, "date": date}


@dataclass
class Weights:
    """``match_share`` of the pairs are matches; ``m`` and ``u`` are the probabilities of each level
    of each comparison among matches and among others."""

    match_share: float | None
    m: dict[str, np.ndarray]
    u: dict[str, np.ndarray]

    def rows(self) -> list[tuple]:
        return [
            (c, level, float(m), float(u), float(np.log2(m / u)), self.match_share)
            for c in LEVELS for level, m, u in zip(LEVELS[c], self.m[c], self.u[c])
        ]

    def weight(self) -> Column:
        """A pair's total weight, from columns with its levels."""
        total = F.lit(0.0)
        for comparison, level, _, _, weight, _ in self.rows():
            total = total + F.when(F.col(comparison) == level, weight).otherwise(0.0)
        return total

    def probability(self, weight: Column) -> Column:
        share = self.match_share or 0.0
        if share in (0.0, 1.0):
            return F.lit(share)
        return 1 / (1 + F.pow(F.lit(2.0), -weight) * ((1 - share) / share))


def fit_patterns(patterns: list[tuple[dict[str, str | None], int]]) -> Weights:
    """The most likely weights for counted patterns, where every m and u has a prior of one more pair
    on average, so that none is 0. Without pairs there is no match share, and all levels are equal.

    Of several starts the one that ends with the greatest likelihood counts. Matches are the class
    in which the parcel numbers agree more often.
    """
    columns = [(c, level) for c in LEVELS for level in LEVELS[c]]
    has = np.array([[p[c] == level for c, level in columns] for p, _ in patterns], float).reshape(len(patterns), len(columns))
    n = np.array([k for _, k in patterns], float)
    groups = [np.flatnonzero([c == g for c, _ in columns]) for g in LEVELS]

    def normal(counts: np.ndarray) -> np.ndarray:
        out = counts + 1.0
        for g in groups:
            out[..., g] /= out[..., g].sum(axis=-1, keepdims=True)
        return out

    def split(levels: dict[str, np.ndarray] | np.ndarray) -> dict[str, np.ndarray]:
        return {c: levels[g] for c, g in zip(LEVELS, groups)}

    if not n.sum():
        even = split(normal(np.zeros(len(columns))))
        return Weights(None, even, even)
    rng, best = np.random.default_rng(1), None
    agrees = has[:, columns.index((PARCEL, "agree"))]
    for start in range(STARTS):
        # the first start takes the pairs whose parcel numbers agree for matches
        match = 0.05 + 0.9 * (agrees if start == 0 else rng.random(len(n)))
        before = -np.inf
        for _ in range(MOST_STEPS):
            share = float(n @ match / n.sum())
            levels = normal(np.array([(n * match) @ has, (n * (1 - match)) @ has]))
            logs = np.log(levels) @ has.T + np.log(np.maximum([share, 1 - share], 1e-300))[:, None]
            total = np.logaddexp(*logs)
            value = n @ total + np.log(levels).sum()
            match = np.exp(logs[0] - total)
            if value - before <= 1e-13 * abs(value):
                break
            before = value
        if best is None or value > best[0] + 1e-9 * abs(value):
            best = value, share, levels
    _, share, (m, u) = best
    at = columns.index((PARCEL, "agree"))
    if m[at] < u[at]:
        share, m, u = 1 - share, u, m
    return Weights(share, split(m), split(u))


def label_free_match_weights(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Weights of all comparisons, estimated from the current scorings without any label.

    Each pair's total weight and match probability are written to ``table``."""
    pairs = current_pairs(read_table(spark, root, "deed_pairs").select("pair_id", "scored_at", "batch_id", *RATIO_COLUMNS, "date_interval_match", "date_exact_match"))
    compared = pairs.select("pair_id", *(level.alias(c) for c, level in agreement_levels().items()))
    counted = compared.groupBy(*LEVELS).count().collect()  # at most one row for each pattern
    found = fit_patterns([(r.asDict(), r["count"]) for r in sorted(counted, key=str)])
    weighed = compared.select("pair_id", found.weight().alias("weight")).withColumn("match_probability", found.probability(F.col("weight")))
    weighed.write.mode("overwrite").parquet(table or fresh_path(spark, "match_weights"))
    return spark.createDataFrame(found.rows(), "comparison string, level string, m double, u double, weight double, match_share double")
