"""Training examples, splits and the match models trained on the scored pairs.

The main forest is trained on decisive pairs (parcel score exactly 0 or 1) whose
pair id falls on the training side of the keyed 60/40 rule; the remaining
decisive pairs are the test rows.  Features are the spec's five comparison
columns with NULL taken as 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.functions.columns import floor_label, is_decisive
from linkqa.operators import labels as lb
from linkqa.operators import models as md
from linkqa.session import fresh_path
from linkqa.sources.tables import read_table
from linkqa.spec import DEED_MATCH_MODEL, LinkageSpec

SPEC = DEED_MATCH_MODEL
FEATURE_NAMES = SPEC.feature_names


def floor_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every scored pair labelled floor(1 - parcel score), NULL as 0."""
    return read_table(spark, root, "deed_pairs").select(
        "pair_id", "scored_at", floor_label("apn_lev_ratio_score").alias("label")
    )


def decisive_labels(spark: SparkSession, root: str) -> DataFrame:
    """Pairs with a clean parcel match or mismatch, labelled 1 - score."""
    ex = lb.decisive_examples(read_table(spark, root, "deed_pairs"), SPEC.label, SPEC.features)
    return ex.select("pair_id", "scored_at", "label")


def _feature_rows(spark: SparkSession, root: str, policy: str) -> DataFrame:
    ex = lb.decisive_examples(read_table(spark, root, "deed_pairs"), SPEC.label, SPEC.features, policy)
    return ex.select("pair_id", "scored_at", "label", lb.feature_array(SPEC.features))


def feature_rows_zero_fill(spark: SparkSession, root: str) -> DataFrame:
    """Decisive training examples, a missing feature counted as 0."""
    return _feature_rows(spark, root, "zero")


def feature_rows_mismatch_fill(spark: SparkSession, root: str) -> DataFrame:
    """Decisive training examples, a missing feature counted as a mismatch."""
    return _feature_rows(spark, root, "mismatch")


def feature_rows_drop_missing(spark: SparkSession, root: str) -> DataFrame:
    """Decisive training examples of pairs that have all five features."""
    return _feature_rows(spark, root, "drop")


SLICE_COLUMNS = [
    "pair_id", "scored_at", "batch_id", "apn_lev_ratio_score", "addr_lev_ratio_score",
    "buyer_lev_ratio_score", "seller_lev_ratio_score", "date_interval_match", "date_exact_match",
]


def first_pairs_by_key(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The first n distinct scored pairs by (pair_id, scored_at)."""
    return lb.first_by_key(read_table(spark, root, "deed_pairs"), n).select(*SLICE_COLUMNS)


def keyed_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Side of each pair under the keyed 60/40 rule, with its number of rows."""
    pairs = read_table(spark, root, "deed_pairs")
    return pairs.groupBy("pair_id").agg(F.count(F.lit(1)).alias("rows")).select(
        "pair_id", lb.keyed_sides(pairs).alias("side"), "rows"
    )


def random_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    """Sizes of a seeded random 60/40 split of the decisive examples, counted in one scan."""
    pairs = read_table(spark, root, "deed_pairs").where(is_decisive(F.col(SPEC.label.name)))
    counts = pairs.select(lb.random_sides().alias("side")).groupBy("side").count()
    sides = spark.createDataFrame([("train",), ("test",)], "side string")
    return sides.join(counts, "side", "left").select("side", F.coalesce("count", F.lit(0)).alias("rows"))


def decisive_split(spark: SparkSession, root: str, spec: LinkageSpec = SPEC, keep=("pair_id", "scored_at")):
    ex = lb.decisive_examples(read_table(spark, root, "deed_pairs"), spec.label, spec.features, keep=keep)
    return lb.keyed_split(ex)


# --- logistic ---------------------------------------------------------------

def fit_logistic(spark: SparkSession, root: str):
    train, test = decisive_split(spark, root)
    return md.train_logistic(train, FEATURE_NAMES, fit_intercept=False), test


def logistic_coefficients(spark: SparkSession, root: str) -> DataFrame:
    """Weights of the no-intercept logistic match model, one row per feature."""
    model, _ = fit_logistic(spark, root)
    rows = [(i, name, float(w)) for i, (name, w) in enumerate(zip(FEATURE_NAMES, model.coefficients.toArray()))]
    return spark.createDataFrame(rows, "position int, feature string, coefficient double")


def logistic_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out decisive pairs scored by the logistic model at threshold 0.5."""
    model, test = fit_logistic(spark, root)
    p = md.logistic_probability(model, FEATURE_NAMES)
    return test.select("pair_id", "scored_at", "label", p.alias("probability")).withColumn(
        "prediction", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0)
    )


def match_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Match probability of every scored pair, partial parcel scores included."""
    model, _ = fit_logistic(spark, root)
    pairs = read_table(spark, root, "deed_pairs")
    feats = lb.feature_columns(SPEC.features, "zero")
    return pairs.select("pair_id", "scored_at", *feats).select(
        "pair_id", "scored_at", md.logistic_probability(model, FEATURE_NAMES).alias("match_probability")
    )


# --- forest -----------------------------------------------------------------

@dataclass
class TrainedForest:
    path: str
    model: object
    scorer: md.ForestScorer


def fit_forest(
    spark: SparkSession,
    train: DataFrame,
    model_path: str,
    num_trees: int = 256,
    single_tree: bool = False,
    max_depth: int = 4,
) -> TrainedForest:
    """Train and save a forest (or one tree), and build its scorer from the saved nodes."""
    if single_tree:
        model = md.train_single_tree(train, FEATURE_NAMES, max_depth)
    else:
        model = md.train_forest(train, FEATURE_NAMES, num_trees=num_trees, max_depth=max_depth)
    md.save_model(model, model_path)
    return TrainedForest(model_path, model, load_scorer(spark, model_path, model))


def load_scorer(spark: SparkSession, model_path: str, model=None) -> md.ForestScorer:
    """A scorer for the forest saved at ``model_path``."""
    model = model if model is not None else md.load_forest(model_path)
    return md.ForestScorer(model, md.saved_nodes(spark, model_path), FEATURE_NAMES)


def match_forest(spark: SparkSession, root: str, model_path: str | None = None, single_tree: bool = False):
    """The match forest and the held-out test rows (with their county).

    Trains and saves a forest on the current pair table, or loads the one saved at
    ``model_path``."""
    train, test = decisive_split(spark, root, keep=("pair_id", "scored_at", "county_code"))
    if model_path:
        model = md.load_forest(model_path)
        return TrainedForest(model_path, model, load_scorer(spark, model_path, model)), test
    return fit_forest(spark, train.drop("county_code"), fresh_path(spark, "models"), single_tree=single_tree), test


def forest_hard_vote_predictions(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Held-out pairs scored by majority vote of the 256-tree forest (ties to 0)."""
    forest, test = match_forest(spark, root, model_path)
    return forest.scorer.score(test).select("pair_id", "scored_at", "label", "votes_1", "prediction")


def forest_soft_vote_predictions(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Held-out pairs scored by the forest's averaged class-1 probability."""
    forest, test = match_forest(spark, root, model_path)
    return forest.scorer.score(test).select(
        "pair_id", "scored_at", "label", "probability",
        F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def single_tree_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out pairs scored by one unbagged depth-4 tree."""
    forest, test = match_forest(spark, root, single_tree=True)
    return forest.scorer.score(test).select("pair_id", "scored_at", "label", "prediction")


def forest_node_table(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Every split and leaf of the trained match forest."""
    forest, _ = match_forest(spark, root, model_path)
    return md.node_table(spark, forest.path).drop("class1_share")


def rescore_with_saved_forest(spark: SparkSession, pairs: DataFrame, model_path: str) -> DataFrame:
    """Score decisive pairs with a forest loaded from ``model_path`` (hard vote)."""
    ex = lb.decisive_examples(pairs, SPEC.label, SPEC.features)
    return load_scorer(spark, model_path).score(ex).select("pair_id", "scored_at", "label", "prediction")


def saved_model_rescoring(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Train and save the forest, then load it and score every decisive pair."""
    forest, _ = match_forest(spark, root, model_path)
    return rescore_with_saved_forest(spark, read_table(spark, root, "deed_pairs"), forest.path)


def forest_evaluation_by_county(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """Test accuracy and error of the forest per county."""
    forest, test = match_forest(spark, root, model_path)
    scored = forest.scorer.score(test)
    return scored.groupBy("county_code").agg(
        F.count(F.lit(1)).alias("test_rows"),
        F.count(F.when(F.col("label") == 1.0, 1)).alias("label_1_rows"),
        (F.count(F.when(F.col("label") == F.col("prediction"), 1)) / F.count(F.lit(1))).alias("accuracy"),
    ).withColumn("test_error", 1.0 - F.col("accuracy"))


def tree_descriptions(model) -> list[tuple[int, str]]:
    """The model's printed description split per tree (text bounded by the model)."""
    import re

    parts = re.split(r"\n(?=  Tree \d+)", model.toDebugString)
    out = []
    for part in parts[1:]:
        m = re.match(r"\s*Tree (\d+)", part)
        out.append((int(m.group(1)), part.strip("\n")))
    return out


def forest_debug_text(spark: SparkSession, root: str, model_path: str | None = None) -> DataFrame:
    """The trained forest's printed description, one row per tree."""
    forest, _ = match_forest(spark, root, model_path)
    return spark.createDataFrame(tree_descriptions(forest.model), "tree_id int, description string")


FLOOR_LABELS_SQL = """
SELECT pair_id, scored_at, coalesce(CAST(floor(1 - apn_lev_ratio_score) AS DOUBLE), 0.0) AS label
FROM deed_pairs
"""

DECISIVE_LABELS_SQL = """
SELECT pair_id, scored_at, 1 - apn_lev_ratio_score AS label
FROM deed_pairs WHERE apn_lev_ratio_score IN (0, 1)
"""

FEATURE_ROWS_ZERO_FILL_SQL = """
SELECT pair_id, scored_at, 1 - apn_lev_ratio_score AS label,
       [coalesce(addr_lev_ratio_score, 0.0), coalesce(buyer_lev_ratio_score, 0.0),
        coalesce(seller_lev_ratio_score, 0.0), coalesce(CAST(date_interval_match AS DOUBLE), 0.0),
        coalesce(CAST(date_exact_match AS DOUBLE), 0.0)] AS features
FROM deed_pairs WHERE apn_lev_ratio_score IN (0, 1)
"""

FEATURE_ROWS_MISMATCH_FILL_SQL = """
SELECT pair_id, scored_at, 1 - apn_lev_ratio_score AS label,
       [coalesce(addr_lev_ratio_score, 1.0), coalesce(buyer_lev_ratio_score, 1.0),
        coalesce(seller_lev_ratio_score, 1.0), coalesce(CAST(date_interval_match AS DOUBLE), 0.0),
        coalesce(CAST(date_exact_match AS DOUBLE), 0.0)] AS features
FROM deed_pairs WHERE apn_lev_ratio_score IN (0, 1)
"""

FEATURE_ROWS_DROP_MISSING_SQL = """
SELECT pair_id, scored_at, 1 - apn_lev_ratio_score AS label,
       [addr_lev_ratio_score, buyer_lev_ratio_score, seller_lev_ratio_score,
        CAST(date_interval_match AS DOUBLE), CAST(date_exact_match AS DOUBLE)] AS features
FROM deed_pairs WHERE apn_lev_ratio_score IN (0, 1)
  AND addr_lev_ratio_score IS NOT NULL AND buyer_lev_ratio_score IS NOT NULL
  AND seller_lev_ratio_score IS NOT NULL AND date_interval_match IS NOT NULL
  AND date_exact_match IS NOT NULL
"""

FIRST_PAIRS_BY_KEY_SQL = """
SELECT DISTINCT pair_id, scored_at, batch_id, apn_lev_ratio_score, addr_lev_ratio_score,
       buyer_lev_ratio_score, seller_lev_ratio_score, date_interval_match, date_exact_match
FROM deed_pairs ORDER BY pair_id, scored_at LIMIT 1000
"""

KEYED_TRAIN_TEST_SPLIT_SQL = """
SELECT pair_id,
       CASE WHEN substr(md5('11:' || CAST(pair_id AS VARCHAR)), 1, 8) < '9999999a'
            THEN 'train' ELSE 'test' END AS side,
       CAST(count(*) AS BIGINT) AS rows
FROM deed_pairs GROUP BY pair_id
"""
