import math

import pytest

from linkqa.functions.columns import floor_label
from linkqa.operators import labels as lb
from linkqa.operators import models as md
from linkqa.plans import training as tr
from linkqa.session import fresh_path
from linkqa.sources.tables import read_table
from tests.oracle import assert_matches_sql

CASES = [
    (tr.floor_labels, tr.FLOOR_LABELS_SQL),
    (tr.decisive_labels, tr.DECISIVE_LABELS_SQL),
    (tr.feature_rows_zero_fill, tr.FEATURE_ROWS_ZERO_FILL_SQL),
    (tr.feature_rows_mismatch_fill, tr.FEATURE_ROWS_MISMATCH_FILL_SQL),
    (tr.feature_rows_drop_missing, tr.FEATURE_ROWS_DROP_MISSING_SQL),
    (tr.first_pairs_by_key, tr.FIRST_PAIRS_BY_KEY_SQL),
    (tr.keyed_train_test_split, tr.KEYED_TRAIN_TEST_SPLIT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, root), root, sql)


def test_floor_label_edge_cases(spark):
    df = spark.createDataFrame([(0.0,), (0.01,), (1.0,), (None,), (1.5,), (-0.25,), (1e-17,)], "s double")
    got = [r[0] for r in df.select(floor_label("s")).collect()]
    assert got == [1.0, 0.0, 0.0, 0.0, -1.0, 1.0, 1.0]


def test_keyed_split_ignores_partitioning(spark, tiny):
    pairs = spark.read.parquet(f"{tiny}/deed_pairs.parquet")
    a = {r.pair_id for r in lb.keyed_split(pairs)[0].select("pair_id").collect()}
    b = {r.pair_id for r in lb.keyed_split(pairs.repartition(7))[0].select("pair_id").collect()}
    assert a == b
    share = len(a) / pairs.select("pair_id").distinct().count()
    assert 0.5 < share < 0.7


def test_random_split_is_disjoint_complete_and_near_sixty(spark, small):
    sides = {r.side: r.rows for r in tr.random_train_test_split(spark, small).collect()}
    total = sides["train"] + sides["test"]
    n = spark.read.parquet(f"{small}/deed_pairs.parquet").where("apn_lev_ratio_score in (0, 1)").count()
    assert total == n
    assert abs(sides["train"] / n - 0.6) <= 0.01 + 3 / math.sqrt(n)


def test_logistic_single_feature_closed_form(spark):
    # one 0/1 feature, no intercept: w = ln(p / (1 - p)) where p = match rate when the feature is set
    rows = [(1.0, 1.0)] * 30 + [(0.0, 1.0)] * 10 + [(0.0, 0.0)] * 5 + [(1.0, 0.0)] * 5
    df = spark.createDataFrame(rows, "label double, x double")
    model = md.train_logistic(df, ["x"])
    assert abs(model.coefficients[0] - math.log(30 / 10)) < 1e-4


def _walk(nodes, row):
    node = nodes[0]
    while not node["is_leaf"]:
        node = nodes[node["left_child"] if row[node["feature"]] <= node["threshold"] else node["right_child"]]
    return node["prediction"]


def test_forest_votes_match_independent_walk(spark, tiny):
    train, test = tr.decisive_split(spark, tiny)
    path = fresh_path(spark, "models-test")
    forest = tr.fit_forest(spark, train, path, num_trees=16)
    nodes = md.node_table(spark, path).collect()
    by_tree = {}
    for r in nodes:
        by_tree.setdefault(r["tree_id"], {})[r["node_id"]] = r.asDict()
    assert len(by_tree) == 16
    for t in by_tree.values():
        assert max(n["depth"] for n in t.values()) <= 4
        leaves = sum(n["is_leaf"] for n in t.values())
        assert len(t) == 2 * leaves - 1  # every split has two children
        assert all(n["left_child"] in t and n["right_child"] in t for n in t.values() if not n["is_leaf"])
    scored = forest.scorer.score(test).collect()
    for r in scored:
        feats = [r[c] for c in tr.FEATURE_NAMES]
        votes = sum(_walk(t, feats) == 1.0 for t in by_tree.values())
        assert votes == r["votes_1"]
        assert r["prediction"] == (1.0 if votes * 2 > 16 else 0.0)
    # rescoring from the saved location reproduces the predictions
    again = tr.rescore_with_saved_forest(spark, spark.read.parquet(f"{tiny}/deed_pairs.parquet"), path)
    before = {(r.pair_id, r.scored_at): r.prediction for r in scored}
    after = {(r.pair_id, r.scored_at): r.prediction for r in again.collect()}
    assert all(after[k] == v for k, v in before.items())


def test_forest_beats_majority_class(spark, small):
    rows = tr.forest_hard_vote_predictions(spark, small).collect()
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    ones = sum(r.label == 1.0 for r in rows) / len(rows)
    assert acc > max(ones, 1 - ones)
    assert all(0 <= r.votes_1 <= 256 for r in rows)


def test_logistic_predictions_beat_majority(spark, small):
    rows = tr.logistic_predictions(spark, small).collect()
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    ones = sum(r.label == 1.0 for r in rows) / len(rows)
    assert acc >= max(ones, 1 - ones) - 0.02
    assert all((r.probability > 0.5) == (r.prediction == 1.0) for r in rows)


def test_single_tree_and_soft_vote(spark, tiny):
    rows = tr.single_tree_predictions(spark, tiny).collect()
    assert rows and all(r.prediction in (0.0, 1.0) for r in rows)
    soft = tr.forest_soft_vote_predictions(spark, tiny).collect()
    assert all(0.0 <= r.probability <= 1.0 for r in soft)


def test_first_by_key_with_many_copies(spark):
    # every key sent five times, in shuffled order
    rows = [(k, k % 3, f"r{k}") for k in range(40) for _ in range(5)]
    import random

    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "pair_id long, scored_at long, v string").repartition(4)
    got = sorted((r.pair_id, r.scored_at) for r in lb.first_by_key(df, 10).collect())
    assert got == [(k, k % 3) for k in range(10)]
    assert lb.first_by_key(df, 100).count() == 40


def test_forest_does_not_depend_on_partitions(spark, tiny):
    train, test = tr.decisive_split(spark, tiny)
    before, votes = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in (2, 9):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            forest = tr.fit_forest(spark, train.repartition(parts), fresh_path(spark, "models-test"), num_trees=24)
            votes.append(sorted(forest.scorer.score(test).select("pair_id", "scored_at", "votes_1").collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert votes[0] == votes[1]


def test_queries_use_the_model_they_are_given(spark, tiny):
    train, _ = tr.decisive_split(spark, tiny)
    path = fresh_path(spark, "models-test")
    tr.fit_forest(spark, train, path, num_trees=5)
    assert {r.tree_id for r in tr.forest_node_table(spark, tiny, path).select("tree_id").distinct().collect()} == set(range(5))
    assert tr.forest_debug_text(spark, tiny, path).count() == 5
    assert max(r.votes_1 for r in tr.forest_hard_vote_predictions(spark, tiny, path).collect()) <= 5


def test_training_rows_of_one_class(spark):
    rows = [(i, 0.0, float(i % 2), 0.5, 0.5, 0.0, 1.0) for i in range(12)]
    df = spark.createDataFrame(rows, "pair_id long, label double, " + ", ".join(f"{c} double" for c in tr.FEATURE_NAMES))
    path = fresh_path(spark, "models-test")
    forest = tr.fit_forest(spark, df, path, single_tree=True)
    assert {(r.prediction, r.probability) for r in forest.scorer.score(df).collect()} == {(0.0, 0.0)}
    assert [(r.depth, r.is_leaf, r.class1_share) for r in md.node_table(spark, path).collect()] == [(0, True, 0.0)]


def test_logistic_coefficients_minimise_log_loss(spark, small):
    """Against Newton's method on the same training rows."""
    import numpy as np

    train, _ = tr.decisive_split(spark, small)
    data = np.array([[r.label, *[r[c] for c in tr.FEATURE_NAMES]] for r in train.collect()])
    y, x, w = data[:, 0], data[:, 1:], np.zeros(len(tr.FEATURE_NAMES))
    for _ in range(60):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.lstsq((x.T * (p * (1 - p))) @ x, x.T @ (y - p), rcond=None)[0]

    def loss(w):
        return np.mean(np.logaddexp(0, -(2 * y - 1) * (x @ w)))

    rows = {r.feature: r.coefficient for r in tr.logistic_coefficients(spark, small).collect()}
    got = np.array([rows[c] for c in tr.FEATURE_NAMES])
    assert loss(got) <= loss(w) + 1e-5
    scored = {(r.pair_id, r.scored_at): r.match_probability for r in tr.match_probabilities(spark, small).collect()}
    some = train.limit(50).collect()
    for r in some:
        want = 1 / (1 + np.exp(-got @ np.array([r[c] for c in tr.FEATURE_NAMES])))
        assert abs(scored[(r.pair_id, r.scored_at)] - want) < 1e-9


def test_county_evaluation_adds_up(spark, tiny):
    train, _ = tr.decisive_split(spark, tiny)
    path = fresh_path(spark, "models-test")
    tr.fit_forest(spark, train, path, num_trees=9)
    counties = tr.forest_evaluation_by_county(spark, tiny, path).collect()
    rows = tr.forest_hard_vote_predictions(spark, tiny, path).collect()
    assert sum(c.test_rows for c in counties) == len(rows)
    assert round(sum(c.accuracy * c.test_rows for c in counties)) == sum(r.label == r.prediction for r in rows)
    assert all(abs(c.accuracy + c.test_error - 1) < 1e-12 for c in counties)


def test_training_partitions_stay_small(spark):
    """Their size has a bound, so that a task's memory doesn't grow with the table."""
    parts = lambda rows: md.in_fixed_order(spark.range(100), rows).rdd.getNumPartitions()
    assert parts(100) == parts(800_000) == 8
    assert parts(5_000_000) == 50
