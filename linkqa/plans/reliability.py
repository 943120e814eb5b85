"""How far stored probabilities and figures can be trusted, and what a manual review needs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkqa.operators.running import running_totals
from linkqa.operators.versions import distinct_rows
from linkqa.plans.ingest import current_pairs
from linkqa.plans.stored_predictions import PREDICTION_KEY, evaluation_rows
from linkqa.plans.training import FEATURE_NAMES, decisive_split, fit_forest
from linkqa.session import fresh_path, stored
from linkqa.sources.tables import read_table

# --- calibration --------------------------------------------------------------

RANGE = "model_run_id string, from_probability double, to_probability double, rows bigint, matches bigint"


def pooled(ranges: Iterator[tuple]) -> list[list]:
    """Neighbouring ranges (run, from, to, rows, matches) of a run joined until the share of matches
    rises strictly. Pools can be pooled again, in any division of the ranges, with the same result."""
    out: list[list] = []
    for r in map(list, ranges):
        while out and out[-1][0] == r[0] and out[-1][4] * r[3] >= r[4] * out[-1][3]:
            run, start, _, rows, matches = out.pop()
            r = [run, start, r[2], rows + r[3], matches + r[4]]
        out.append(r)
    return out


def calibrated_match_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """The match rate that each range of a run's probabilities really has: the rising function of
    probability that is closest to the labels (isotonic regression).

    Each task pools the ranges of its own stretch of probabilities; what is left of a run, far fewer
    ranges, is pooled once more."""
    usable = F.col("label").isin(0.0, 1.0) & F.col("probability").between(0.0, 1.0)
    rows = distinct_rows(read_table(spark, root, "match_predictions").where(usable), PREDICTION_KEY)
    points = rows.groupBy("model_run_id", "probability").agg(F.count("*").alias("rows"), F.count_if(F.col("label") == 1).alias("matches"))
    points = points.select("model_run_id", F.col("probability").alias("from_probability"), F.col("probability").alias("to_probability"), "rows", "matches")
    order = ["model_run_id", "from_probability"]

    names = points.columns

    def pool_part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield pd.DataFrame(pooled(r for b in batches for r in b.itertuples(index=False, name=None)), columns=names)

    def pool_run(ranges: pd.DataFrame) -> pd.DataFrame:
        in_order = ranges.sort_values("from_probability").itertuples(index=False, name=None)
        return pd.DataFrame(pooled(in_order), columns=ranges.columns)

    parts = points.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(pool_part, RANGE)
    ranges = parts.groupBy("model_run_id").applyInPandas(pool_run, RANGE)
    return ranges.withColumn("match_rate", F.col("matches") / F.col("rows"))


# --- intervals ----------------------------------------------------------------

METRICS = ("accuracy", "weighted_precision", "weighted_f1", "weighted_fpr")
INTERVALS = "model_run_id string, metric string, pairs bigint, estimate double, low double, high double"


def weighted_figures(cells: np.ndarray, labels: list[float], kinds: list[tuple[float, float]]) -> np.ndarray:
    """METRICS for each row of ``cells``, the numbers of rows of each kind (label, prediction); NaN
    where a metric is undefined."""
    of = lambda test: cells[:, [test(label, p) for label, p in kinds]].sum(axis=1)
    n = cells.sum(axis=1)
    sums = np.zeros((len(METRICS), len(cells)))
    with np.errstate(divide="ignore", invalid="ignore"):
        for x in labels:
            right, support, predicted = of(lambda l, p: l == p == x), of(lambda l, p: l == x), of(lambda l, p: p == x)
            precision = np.where(predicted > 0, right / predicted, 0.0)
            f1 = np.where(right > 0, 2 * right / (support + predicted), 0.0)
            # a class without rows has no weight
            fpr = np.where(support > 0, (predicted - right) / (n - support), 0.0)
            sums += [right, *(support * m for m in (precision, f1, fpr))]
        return (sums / n).T


def run_metric_intervals(spark: SparkSession, root: str, draws: int = 4000, seed: int = 1) -> DataFrame:
    """95% intervals of each run's metrics, from samples of its pairs with replacement.

    Pairs whose predictions have the same kinds are exchangeable, so they are only counted, and a
    sample is a draw of these counts. A run has few kinds of pairs, whatever its size."""
    rows = evaluation_rows(spark, root).groupBy("model_run_id", "pair_id", "label", "prediction").count()
    pairs = rows.groupBy("model_run_id", "pair_id").agg(F.array_sort(F.collect_list(F.struct("label", "prediction", "count"))).alias("kinds"))
    counted = pairs.groupBy("model_run_id", "kinds").agg(F.count("*").alias("pairs"))

    def draw(run: pd.DataFrame) -> pd.DataFrame:
        patterns = sorted(([tuple(k.values()) for k in kinds], n) for kinds, n in zip(run["kinds"], run["pairs"]))
        kinds = sorted({(label, p) for pattern, _ in patterns for label, p, _ in pattern})
        holds = np.zeros((len(patterns), len(kinds)))
        for i, (pattern, _) in enumerate(patterns):
            for label, p, n in pattern:
                holds[i, kinds.index((label, p))] += n
        sizes = np.array([n for _, n in patterns])
        labels, total = sorted({label for label, _ in kinds}), int(sizes.sum())
        (exact,) = weighted_figures(sizes[None, :] @ holds, labels, kinds)
        drawn = np.random.default_rng(seed).multinomial(total, sizes / total, draws) @ holds
        drawn = weighted_figures(drawn, labels, kinds)
        out = []
        for metric, estimate, values in zip(METRICS, exact, drawn.T):
            values = values[~np.isnan(values)]
            ends = (None, None, None) if np.isnan(estimate) else (estimate, *np.quantile(values, (0.025, 0.975)))
            out.append((run["model_run_id"].iloc[0], metric, total, *ends))
        return pd.DataFrame(out, columns=[f.split()[0] for f in INTERVALS.split(", ")])

    return counted.groupBy("model_run_id").applyInPandas(draw, INTERVALS)


# --- review sample ------------------------------------------------------------

def parcel_stratum() -> Column:
    score = F.col("apn_lev_ratio_score")
    return F.when(score.isNull(), "missing").when(score == 0, "match").when(score == 1, "mismatch").otherwise("partial")


def match_review_sample(spark: SparkSession, root: str, per_stratum: int = 200, seed: int = 1) -> DataFrame:
    """Pairs for manual review: ``per_stratum`` from each kind of parcel score, each with the number
    of pairs that it stands for.

    A seeded hash of the pair id puts the pairs in random order; each task keeps the first ones."""
    columns = ["pair_id", "scored_at", "batch_id", "src_deed_key", "tgt_deed_key", "apn_lev_ratio_score"]
    pairs = stored(
        current_pairs(read_table(spark, root, "deed_pairs").select(*columns))
        .select("pair_id", "src_deed_key", "tgt_deed_key", parcel_stratum().alias("stratum"), F.md5(F.concat_ws(":", F.lit(seed), "pair_id")).alias("place"))
    )
    sizes = pairs.groupBy("stratum").agg(F.count("*").alias("stratum_pairs"))
    order = Window.partitionBy("stratum").orderBy("place", "pair_id")
    drawn = pairs.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_stratum)
    weight = F.col("stratum_pairs") / F.least("stratum_pairs", F.lit(per_stratum))
    return drawn.join(F.broadcast(sizes), "stratum").select(  # four strata
        "pair_id", "src_deed_key", "tgt_deed_key", "stratum", "stratum_pairs", weight.alias("weight")
    )


# --- feature importance -------------------------------------------------------

def forest_feature_importance(spark: SparkSession, root: str, seed: int = 1) -> DataFrame:
    """How much accuracy the match forest loses when one comparison's values are dealt out anew.

    The test rows are put in random order, and each gets the values of the next one. All variants of
    a row are scored in one pass. Without training or test rows the figures are NULL."""
    train, test = decisive_split(spark, root)
    learnt = not train.isEmpty()
    forest = fit_forest(spark, train, fresh_path(spark, "models"))
    order = F.md5(F.concat_ws(":", F.lit(seed), *(F.col(c).cast("string") for c in ("pair_id", "scored_at"))))
    rows = test.select("label", *FEATURE_NAMES, order.alias("place"))
    rows = stored(running_totals(rows, ["place", "label", *FEATURE_NAMES], name="at"))
    n = rows.count()
    following = rows.select(F.pmod(F.col("at") - 1, F.lit(max(n, 1))).alias("at"), F.struct(*FEATURE_NAMES).alias("other"))
    variants = F.array(
        *(
            F.struct(F.lit(i).alias("position"), *(F.col(f"other.{c}" if i == j else c).alias(c) for j, c in enumerate(FEATURE_NAMES)))
            for i in range(-1, len(FEATURE_NAMES))
        )
    )
    scored = forest.scorer.score(rows.join(following, "at").select("label", F.explode(variants).alias("v")).select("label", "v.*"))
    right = {r[0]: r[1] for r in scored.groupBy("position").agg(F.count_if(F.col("label") == F.col("prediction"))).collect()}
    share = lambda i: right[i] / n if n and learnt else None
    out = [
        (i, c, n, share(-1), share(i), None if share(i) is None else (right[-1] - right[i]) / n) for i, c in enumerate(FEATURE_NAMES)
    ]
    return spark.createDataFrame(out, "position int, feature string, test_rows bigint, accuracy double, shuffled_accuracy double, importance double")
