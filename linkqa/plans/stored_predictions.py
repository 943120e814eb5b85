"""Evaluation of stored model predictions (``match_predictions``).

Evaluation rows of a run are its predictions with a known label; rows equal in
(model_run_id, pair_id, scored_at) are copies and count once, while a pair scored
again at another time counts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkqa.session import materialize, stored
from linkqa.functions.columns import is_decisive
from linkqa.operators import evaluation as ev
from linkqa.operators.versions import distinct_rows, latest_by_key
from linkqa.sources.tables import read_table

RUN = ["model_run_id"]
PREDICTION_KEY = ["model_run_id", "pair_id", "scored_at"]
THRESHOLDS = [i / 20 for i in range(1, 20)]


def evaluation_rows(spark: SparkSession, root: str) -> DataFrame:
    preds = read_table(spark, root, "match_predictions")
    return distinct_rows(preds.where(F.col("label").isNotNull()), PREDICTION_KEY)


def _cells(spark: SparkSession, root: str, swapped: bool = False) -> DataFrame:
    """The confusion cells of every run, computed in one pass over the predictions
    and checkpointed: they are a few rows per run, and every metric reads them."""
    rows = evaluation_rows(spark, root)
    if swapped:
        rows = ev.swap_axes(rows)
    return materialize(ev.confusion_cells(rows, RUN))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each run by true class and predicted class, empty cells as 0."""
    return _cells(spark, root)


def accuracy_and_error(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and test error of each run."""
    return ev.accuracy_and_error(_cells(spark, root), RUN)


def class_support(spark: SparkSession, root: str) -> DataFrame:
    """Per run and true class: support, predicted and true-positive counts."""
    return ev.class_support(_cells(spark, root), RUN).drop("N")


def per_label_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, FPR and F1 of each true class of each run."""
    pl = ev.per_label_metrics(ev.class_support(_cells(spark, root), RUN))
    return pl.select("model_run_id", "label", "precision", "recall", "fpr", "f1")


def weighted_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Support-weighted metrics of each run, the figures its report publishes."""
    pl = ev.per_label_metrics(ev.class_support(_cells(spark, root), RUN))
    return ev.weighted_metrics(pl, RUN)


def swapped_axis_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Metrics with true and predicted columns exchanged, as old forest reports have them."""
    pl = ev.per_label_metrics(ev.class_support(_cells(spark, root, swapped=True), RUN))
    w = ev.weighted_metrics(pl, RUN)
    return pl.join(w, RUN).select(
        "model_run_id", "label", "precision", "recall", "f1",
        "weighted_precision", "weighted_f1", "weighted_fpr",
    )


def performance_summary(spark: SparkSession, root: str) -> DataFrame:
    """The performance record of each run, with the label-precision and matrix texts."""
    cells = _cells(spark, root)
    pl = ev.per_label_metrics(ev.class_support(cells, RUN))
    w = ev.weighted_metrics(pl, RUN)
    return (
        w.join(ev.label_performance_text(pl, RUN), RUN)
        .join(ev.matrix_text(cells, RUN), RUN)
        .select(
            "model_run_id",
            "accuracy",
            F.col("weighted_precision").alias("precision"),
            F.col("weighted_recall").alias("recall"),
            F.col("weighted_f1").alias("f1"),
            F.col("weighted_fpr").alias("falsePositiveRate"),
            "labelPerformance",
            "confusionMatrix",
            F.lit(None).cast("string").alias("modelLocation"),
        )
    )


def threshold_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Precision and recall of the match class at cut-offs 0.05, 0.10, ..., 0.95."""
    rows = evaluation_rows(spark, root).where(F.col("probability").isNotNull())
    return ev.threshold_metrics(rows, THRESHOLDS, RUN)


def roc_auc_by_run(spark: SparkSession, root: str) -> DataFrame:
    """Area under the ROC curve of each run's probabilities (runs with both classes)."""
    rows = evaluation_rows(spark, root).where(
        F.col("probability").isNotNull() & F.col("label").isin(0.0, 1.0)
    )
    return ev.roc_auc(rows, RUN)


def paired_run_comparison(spark: SparkSession, root: str) -> DataFrame:
    """For every two runs, on the pairs both predicted: both right, one right, or none."""
    labelled = read_table(spark, root, "match_predictions").where(F.col("label").isNotNull())
    verdicts = stored(
        latest_by_key(labelled.drop("probability"), ["model_run_id", "pair_id"], ["scored_at"]).select(
            "model_run_id", "pair_id", "label", (F.col("label") == F.col("prediction")).alias("right")
        )
    )
    a, b = (verdicts.select("pair_id", *[F.col(c).alias(f"{c}_{x}") for c in ("model_run_id", "label", "right")]) for x in "ab")
    both = a.join(b, "pair_id").where("model_run_id_a < model_run_id_b")
    agree, a_right, b_right = F.col("label_a") == F.col("label_b"), F.col("right_a"), F.col("right_b")
    return both.groupBy(F.col("model_run_id_a").alias("run_a"), F.col("model_run_id_b").alias("run_b")).agg(
        F.count(F.lit(1)).alias("common"),
        F.count_if(~agree).alias("label_conflicts"),
        F.count_if(agree & a_right & b_right).alias("both_right"),
        F.count_if(agree & a_right & ~b_right).alias("only_a_right"),
        F.count_if(agree & ~a_right & b_right).alias("only_b_right"),
        F.count_if(agree & ~a_right & ~b_right).alias("both_wrong"),
    )


def model_drift_by_batch(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the newest forest run per load batch, beside that on all earlier batches."""
    rows = evaluation_rows(spark, root)
    serving = rows.where(F.col("model_run_id").startswith("rf_")).agg(F.max("model_run_id")).first()[0]
    pairs = read_table(spark, root, "deed_pairs").select("pair_id", "scored_at", "batch_id")
    batches = latest_by_key(pairs, ["pair_id"], ["scored_at", "batch_id"]).select("pair_id", "batch_id")
    counts = (
        rows.where(F.col("model_run_id") == F.lit(serving)).join(batches, "pair_id", "left").groupBy("batch_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == F.col("prediction")).alias("correct"))
    )
    # one row a load batch
    earlier = Window.partitionBy(F.col("batch_id").isNull()).orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        "batch_id", "rows", "correct", (F.col("correct") / F.col("rows")).alias("accuracy"),
        (F.sum("correct").over(earlier) / F.sum("rows").over(earlier)).alias("prior_accuracy"),
    )


def run_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Runs ranked by accuracy (ties share a rank), with weighted F1 and model kind.

    The ranking window runs over the per-run summary, one row per run.
    """
    cells = _cells(spark, root)
    acc = ev.accuracy_and_error(cells, RUN).select("model_run_id", "accuracy")
    w = ev.weighted_metrics(ev.per_label_metrics(ev.class_support(cells, RUN)), RUN)
    return acc.join(w.select("model_run_id", "weighted_f1"), RUN).select(
        "model_run_id",
        F.substring_index("model_run_id", "_", 1).alias("model_kind"),
        "accuracy",
        "weighted_f1",
        F.rank().over(Window.orderBy(F.col("accuracy").desc())).cast("int").alias("rank"),
    )


def current_labels(pairs: DataFrame) -> DataFrame:
    """pair_id and its current label (1 - apn score of the latest scoring when
    decisive, else NULL)."""
    cur = latest_by_key(pairs, ["pair_id"], ["scored_at", "batch_id"])
    score = F.col("apn_lev_ratio_score")
    return cur.select(
        "pair_id", F.when(is_decisive(score), 1.0 - score).alias("current_label")
    )


def prediction_label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Stored labels that disagree with the current scored-pair table."""
    preds = (
        read_table(spark, root, "match_predictions")
        .where(F.col("label").isNotNull())
        .select("model_run_id", "pair_id", "label")
        .distinct()
    )
    cur = current_labels(read_table(spark, root, "deed_pairs")).withColumn("_known", F.lit(True))
    j = preds.join(cur, "pair_id", "left")
    status = (
        F.when(F.col("_known").isNull(), "unknown_pair")
        .when(F.col("current_label").isNull(), "not_decisive")
        .when(F.col("current_label") != F.col("label"), "mismatch")
    )
    return (
        j.withColumn("status", status)
        .where(F.col("status").isNotNull())
        .select(
            "model_run_id",
            "pair_id",
            "label",
            F.when(F.col("status") == "mismatch", F.col("current_label")).alias("current_label"),
            "status",
        )
    )


_EVAL_ROWS_SQL = """
WITH ev AS (
  SELECT DISTINCT model_run_id, pair_id, scored_at, label, prediction, probability
  FROM match_predictions WHERE label IS NOT NULL
), cells0 AS (
  SELECT model_run_id, label, prediction, count(*) AS n FROM ev GROUP BY ALL
), cells AS (
  SELECT l.model_run_id, l.label, p.prediction, CAST(coalesce(c.n, 0) AS BIGINT) AS n
  FROM (SELECT DISTINCT model_run_id, label FROM ev) l
  JOIN (SELECT DISTINCT model_run_id, prediction FROM ev) p USING (model_run_id)
  LEFT JOIN cells0 c ON c.model_run_id = l.model_run_id AND c.label = l.label
                    AND c.prediction = p.prediction
), support AS (
  SELECT s.model_run_id, s.label, s.support, coalesce(p.predicted, 0) AS predicted, s.tp, t.N
  FROM (SELECT model_run_id, label, sum(n) AS support,
               sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS tp
        FROM cells GROUP BY ALL) s
  LEFT JOIN (SELECT model_run_id, prediction, sum(n) AS predicted FROM cells GROUP BY ALL) p
         ON p.model_run_id = s.model_run_id AND p.prediction = s.label
  JOIN (SELECT model_run_id, sum(n) AS N FROM cells GROUP BY ALL) t
    ON t.model_run_id = s.model_run_id
), per_label AS (
  SELECT *, CASE WHEN precision + recall > 0
                 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM (SELECT *, CASE WHEN predicted > 0 THEN tp / predicted ELSE 0.0 END AS precision,
               tp / support AS recall,
               (predicted - tp) / nullif(N - support, 0) AS fpr
        FROM support)
), weighted AS (
  SELECT model_run_id, sum(tp) / any_value(N) AS accuracy,
         sum(precision * support) / any_value(N) AS weighted_precision,
         sum(recall * support) / any_value(N) AS weighted_recall,
         sum(f1 * support) / any_value(N) AS weighted_f1,
         CASE WHEN count(fpr) = count(*) THEN sum(fpr * support) / any_value(N) END AS weighted_fpr
  FROM per_label GROUP BY model_run_id
)
"""

CONFUSION_MATRIX_SQL = _EVAL_ROWS_SQL + "SELECT model_run_id, label, prediction, n FROM cells"

ACCURACY_AND_ERROR_SQL = _EVAL_ROWS_SQL + """
SELECT model_run_id, CAST(sum(n) AS BIGINT) AS rows,
       CAST(sum(CASE WHEN label = prediction THEN n ELSE 0 END) AS BIGINT) AS correct,
       sum(CASE WHEN label = prediction THEN n ELSE 0 END) / sum(n) AS accuracy,
       sum(CASE WHEN label <> prediction THEN n ELSE 0 END) / sum(n) AS test_error
FROM cells GROUP BY model_run_id
"""

CLASS_SUPPORT_SQL = _EVAL_ROWS_SQL + """
SELECT model_run_id, label, CAST(support AS BIGINT) AS support,
       CAST(predicted AS BIGINT) AS predicted, CAST(tp AS BIGINT) AS tp FROM support
"""

PER_LABEL_METRICS_SQL = _EVAL_ROWS_SQL + """
SELECT model_run_id, label, precision, recall, fpr, f1 FROM per_label
"""

WEIGHTED_METRICS_SQL = _EVAL_ROWS_SQL + "SELECT * FROM weighted"

SWAPPED_AXIS_METRICS_SQL = _EVAL_ROWS_SQL.replace(
    "SELECT DISTINCT model_run_id, pair_id, scored_at, label, prediction, probability",
    "SELECT DISTINCT model_run_id, pair_id, scored_at, prediction AS label, label AS prediction, probability",
) + """
SELECT p.model_run_id, p.label, p.precision, p.recall, p.f1,
       w.weighted_precision, w.weighted_f1, w.weighted_fpr
FROM per_label p JOIN weighted w USING (model_run_id)
"""

PERFORMANCE_SUMMARY_SQL = _EVAL_ROWS_SQL + """
, lines AS (
  SELECT model_run_id, label, string_agg(CAST(n AS VARCHAR), ' ' ORDER BY prediction) AS line
  FROM cells GROUP BY ALL
)
SELECT w.model_run_id, w.accuracy, w.weighted_precision AS precision,
       w.weighted_recall AS recall, w.weighted_f1 AS f1, w.weighted_fpr AS falsePositiveRate,
       (SELECT string_agg(printf('Precision(%.1f) = %.6f ', label, precision), '' ORDER BY label)
          FROM per_label p WHERE p.model_run_id = w.model_run_id) AS labelPerformance,
       (SELECT string_agg(line, chr(10) ORDER BY label)
          FROM lines l WHERE l.model_run_id = w.model_run_id) AS confusionMatrix,
       CAST(NULL AS VARCHAR) AS modelLocation
FROM weighted w
"""

THRESHOLD_METRICS_SQL = """
WITH ev AS (
  SELECT DISTINCT model_run_id, pair_id, scored_at, label, prediction, probability
  FROM match_predictions WHERE label IS NOT NULL AND probability IS NOT NULL
), t AS (SELECT i / 20 AS threshold FROM range(1, 20) r(i))
SELECT model_run_id, threshold,
       CAST(count(*) FILTER (WHERE probability >= threshold) AS BIGINT) AS predicted_pos,
       CAST(count(*) FILTER (WHERE probability >= threshold AND label = 1) AS BIGINT) AS tp,
       count(*) FILTER (WHERE probability >= threshold AND label = 1)
         / nullif(count(*) FILTER (WHERE probability >= threshold), 0) AS precision,
       count(*) FILTER (WHERE probability >= threshold AND label = 1)
         / nullif(count(*) FILTER (WHERE label = 1), 0) AS recall
FROM ev, t GROUP BY model_run_id, threshold
"""

ROC_AUC_BY_RUN_SQL = """
WITH ev AS (
  SELECT DISTINCT model_run_id, pair_id, scored_at, label, prediction, probability
  FROM match_predictions WHERE label IN (0, 1) AND probability IS NOT NULL
), pts AS (
  SELECT model_run_id, probability AS p,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM ev GROUP BY ALL
), cum AS (
  SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_run_id ORDER BY p
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
  FROM pts
)
SELECT model_run_id, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       sum(pos * (below + 0.5 * neg)) / (sum(pos) * sum(neg)) AS auc
FROM cum GROUP BY model_run_id HAVING sum(pos) > 0 AND sum(neg) > 0
"""

RUN_RANKING_SQL = _EVAL_ROWS_SQL + """
SELECT model_run_id, split_part(model_run_id, '_', 1) AS model_kind, accuracy, weighted_f1,
       CAST(rank() OVER (ORDER BY accuracy DESC) AS INTEGER) AS rank
FROM weighted
"""

PREDICTION_LABEL_AUDIT_SQL = """
WITH cur AS (
  SELECT pair_id,
         CASE WHEN apn_lev_ratio_score IN (0, 1) THEN 1 - apn_lev_ratio_score END AS current_label
  FROM deed_pairs
  QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY scored_at DESC, batch_id DESC) = 1
), p AS (
  SELECT DISTINCT model_run_id, pair_id, label FROM match_predictions WHERE label IS NOT NULL
), j AS (
  SELECT p.*, c.current_label, c.pair_id IS NOT NULL AS known
  FROM p LEFT JOIN cur c USING (pair_id)
)
SELECT model_run_id, pair_id, label,
       CASE WHEN known AND current_label IS NOT NULL AND current_label <> label
            THEN current_label END AS current_label,
       CASE WHEN NOT known THEN 'unknown_pair'
            WHEN current_label IS NULL THEN 'not_decisive'
            ELSE 'mismatch' END AS status
FROM j
WHERE NOT known OR current_label IS NULL OR current_label <> label
"""

PAIRED_RUN_COMPARISON_SQL = """
WITH v AS (
  SELECT model_run_id AS run, pair_id, label, label = prediction AS ok FROM match_predictions WHERE label IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY model_run_id, pair_id ORDER BY scored_at DESC) = 1
)
SELECT a.run AS run_a, b.run AS run_b, CAST(count(*) AS BIGINT) AS common,
       CAST(count(*) FILTER (WHERE a.label <> b.label) AS BIGINT) AS label_conflicts,
       CAST(count(*) FILTER (WHERE a.label = b.label AND a.ok AND b.ok) AS BIGINT) AS both_right,
       CAST(count(*) FILTER (WHERE a.label = b.label AND a.ok AND NOT b.ok) AS BIGINT) AS only_a_right,
       CAST(count(*) FILTER (WHERE a.label = b.label AND NOT a.ok AND b.ok) AS BIGINT) AS only_b_right,
       CAST(count(*) FILTER (WHERE a.label = b.label AND NOT a.ok AND NOT b.ok) AS BIGINT) AS both_wrong
FROM v a JOIN v b ON a.pair_id = b.pair_id AND a.run < b.run GROUP BY 1, 2
"""

MODEL_DRIFT_BY_BATCH_SQL = """
WITH r AS (
  SELECT DISTINCT ON (pair_id, scored_at) pair_id, label = prediction AS ok FROM match_predictions
  WHERE label IS NOT NULL AND model_run_id =
    (SELECT max(model_run_id) FROM match_predictions WHERE model_run_id LIKE 'rf\\_%' ESCAPE '\\' AND label IS NOT NULL)
), b AS (
  SELECT pair_id, batch_id FROM deed_pairs
  QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY scored_at DESC, batch_id DESC) = 1
), c AS (
  SELECT batch_id, count(*) AS n, count(*) FILTER (WHERE ok) AS correct FROM r LEFT JOIN b USING (pair_id) GROUP BY 1
)
SELECT batch_id, CAST(n AS BIGINT) AS rows, CAST(correct AS BIGINT) AS correct, correct / n AS accuracy,
       (SELECT sum(e.correct) / sum(e.n) FROM c e WHERE e.batch_id < c.batch_id) AS prior_accuracy
FROM c
"""
