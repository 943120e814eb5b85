"""Classifier evaluation from (label, prediction) rows.

Only :func:`confusion_cells` scans the scored rows: one partial aggregate by
(group, label, prediction).  Every other metric derives from that tiny table of
cells, so adding metrics never adds a pass over the data.

Orientation: matrix rows are true classes, columns are predicted classes.  Per
class ``l``: ``support`` = rows truly ``l``, ``predicted`` = rows predicted ``l``,
``tp`` = both.  Classes are the true labels present; a class that is only ever
predicted gets no per-class row but still counts in ``N``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkqa.operators.running import running_totals
from linkqa.functions.columns import safe_div

_G = "_group"


def _by(by: Sequence[str]) -> list[str]:
    return list(by) if by else [_G]


def _with_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.withColumn(_G, F.lit(0))


def _drop_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df if by else df.drop(_G)


def swap_axes(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Exchange the true and predicted columns (how older forest reports were computed)."""
    return scored.withColumnsRenamed({label: "_tmp_label"}).withColumnsRenamed(
        {prediction: label, "_tmp_label": prediction}
    )


def confusion_cells(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Counts ``n`` per (group, label, prediction), zero-filled over the grid of the
    group's label values by its prediction values."""
    g = _by(by)
    s = _with_group(scored, by).select(
        *g, F.col(label).cast("double").alias("label"), F.col(prediction).cast("double").alias("prediction")
    )
    cells = s.groupBy(*g, "label", "prediction").agg(F.count(F.lit(1)).alias("n"))
    labels = cells.select(*g, "label").distinct()
    preds = cells.select(*g, "prediction").distinct()
    grid = labels.join(preds, g)
    out = grid.join(cells, [*g, "label", "prediction"], "left").select(
        *g, "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    return _drop_group(out, by)


def class_support(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per (group, true label): support, predicted, tp, and the group's row count N."""
    g = _by(by)
    c = _with_group(cells, by)
    support = c.groupBy(*g, "label").agg(
        F.sum("n").alias("support"),
        F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0)).alias("tp"),
    )
    predicted = c.groupBy(*g, "prediction").agg(F.sum("n").alias("predicted"))
    totals = c.groupBy(*g).agg(F.sum("n").alias("N"))
    out = (
        support.join(predicted.withColumnRenamed("prediction", "label"), [*g, "label"], "left")
        .join(totals, g)
        .select(
            *g,
            "label",
            F.col("support").cast("long").alias("support"),
            F.coalesce("predicted", F.lit(0)).cast("long").alias("predicted"),
            F.col("tp").cast("long").alias("tp"),
            F.col("N").cast("long").alias("N"),
        )
    )
    return _drop_group(out, by)


def per_label_metrics(support: DataFrame) -> DataFrame:
    """Adds precision, recall, fpr and f1 to the rows of :func:`class_support`.

    precision is 0 when the class is never predicted; fpr is NULL when every row
    belongs to the class; f1 is 0 when precision and recall are both 0.
    """
    tp, pred, sup, n = (F.col(c) for c in ("tp", "predicted", "support", "N"))
    precision = F.when(pred > 0, tp.cast("double") / pred).otherwise(F.lit(0.0))
    recall = safe_div(tp, sup)
    fpr = safe_div(pred - tp, n - sup)
    return (
        support.withColumn("precision", precision)
        .withColumn("recall", recall)
        .withColumn("fpr", fpr)
        .withColumn(
            "f1",
            F.when(
                F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")),
            ).otherwise(F.lit(0.0)),
        )
    )


def weighted_metrics(per_label: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Support-weighted precision, recall, F1 and FPR per group, plus accuracy.

    Each is ``sum(metric * support) / N``; weighted recall therefore equals
    accuracy.  The weighted FPR is NULL when any class's FPR is NULL.
    """
    g = _by(by)
    p = _with_group(per_label, by)
    n = F.first("N")

    def w(m: str) -> Column:
        return F.sum(F.col(m) * F.col("support")) / n

    out = p.groupBy(*g).agg(
        (F.sum("tp") / n).alias("accuracy"),
        w("precision").alias("weighted_precision"),
        w("recall").alias("weighted_recall"),
        w("f1").alias("weighted_f1"),
        F.when(F.count("fpr") == F.count(F.lit(1)), w("fpr")).alias("weighted_fpr"),
    )
    return _drop_group(out, by)


def accuracy_and_error(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """rows, correct, accuracy and test error per group."""
    g = _by(by)
    c = _with_group(cells, by)
    out = (
        c.groupBy(*g)
        .agg(
            F.sum("n").cast("long").alias("rows"),
            F.sum(F.when(F.col("label") == F.col("prediction"), F.col("n")).otherwise(0))
            .cast("long")
            .alias("correct"),
        )
        .withColumn("accuracy", safe_div(F.col("correct"), F.col("rows")))
        .withColumn("test_error", safe_div(F.col("rows") - F.col("correct"), F.col("rows")))
    )
    return _drop_group(out, by)


def matrix_text(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The matrix as text: one line per true label ascending, counts by prediction
    ascending separated by a space, lines joined by a newline."""
    g = _by(by)
    c = _with_group(cells, by)
    lines = c.groupBy(*g, "label").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("prediction", "n"))),
                lambda x: x["n"].cast("string"),
            ),
            " ",
        ).alias("line")
    )
    out = lines.groupBy(*g).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("label", "line"))), lambda x: x["line"]),
            "\n",
        ).alias("confusionMatrix")
    )
    return _drop_group(out, by)


def label_performance_text(per_label: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``Precision(<label>) = <precision> `` per true label ascending, concatenated;
    label with one decimal, precision with six."""
    g = _by(by)
    p = _with_group(per_label, by)
    out = p.groupBy(*g).agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("label", "precision"))),
                lambda x: F.format_string("Precision(%.1f) = %.6f ", x["label"], x["precision"]),
            ),
            "",
        ).alias("labelPerformance")
    )
    return _drop_group(out, by)


def threshold_metrics(
    scored: DataFrame,
    thresholds: Sequence[float],
    by: Sequence[str] = (),
    label: str = "label",
    probability: str = "probability",
) -> DataFrame:
    """Precision and recall of class 1 at each probability cut-off.

    All cut-offs are counted in ONE aggregate (two conditional counts each), so the
    rows are never multiplied by the number of thresholds.
    """
    g = _by(by)
    s = _with_group(scored, by)
    p, y = F.col(probability), F.col(label)
    aggs = [F.count(F.when(y == 1.0, 1)).alias("_pos")]
    for i, t in enumerate(thresholds):
        aggs.append(F.count(F.when(p >= F.lit(t), 1)).alias(f"_pp{i}"))
        aggs.append(F.count(F.when((p >= F.lit(t)) & (y == 1.0), 1)).alias(f"_tp{i}"))
    wide = s.groupBy(*g).agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"_pp{i}").alias("predicted_pos"),
                F.col(f"_tp{i}").alias("tp"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    out = wide.select(*g, "_pos", F.inline(rows)).select(
        *g,
        "threshold",
        "predicted_pos",
        "tp",
        safe_div(F.col("tp"), F.col("predicted_pos")).alias("precision"),
        safe_div(F.col("tp"), F.col("_pos")).alias("recall"),
    )
    return _drop_group(out, by)


def roc_auc(
    scored: DataFrame,
    by: Sequence[str] = (),
    label: str = "label",
    probability: str = "probability",
) -> DataFrame:
    """Exact area under the ROC curve (Mann-Whitney, ties count one half).

    Rows are first reduced to one row per distinct probability with its positive and
    negative counts.  A running total over these rows, range-partitioned by group and
    probability, gives the negatives ranked below each, however the scores cluster.
    """
    g = _by(by)
    s = _with_group(scored, by)
    points = s.groupBy(*g, F.col(probability).cast("double").alias("p")).agg(
        F.count(F.when(F.col(label) == 1.0, 1)).alias("pos"),
        F.count(F.when(F.col(label) == 0.0, 1)).alias("neg"),
    )
    pos, neg, before = F.col("pos").cast("double"), F.col("neg"), F.col("before")
    out = (
        running_totals(points, [*g, "p"], "neg")
        .groupBy(*g)
        .agg(
            F.sum("pos").alias("positives"),
            F.sum("neg").alias("negatives"),
            # the total goes on across groups: take off what stands before the group
            (F.sum(pos * (before + neg * 0.5)) - F.min("before") * F.sum(pos)).alias("_u"),
        )
        .where((F.col("positives") > 0) & (F.col("negatives") > 0))
        .select(
            *g,
            "positives",
            "negatives",
            (F.col("_u") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc"),
        )
    )
    return _drop_group(out, by)


def zero_filled(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Complete stored (label, prediction, n) counts to the group's full grid."""
    g = _by(by)
    c = _with_group(counts, by)
    labels = c.select(*g, "label").distinct()
    preds = c.select(*g, "prediction").distinct()
    out = labels.join(preds, g).join(c, [*g, "label", "prediction"], "left").select(
        *g, "label", "prediction", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )
    return _drop_group(out, by)
