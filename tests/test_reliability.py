from collections import Counter, defaultdict

import numpy as np
import pytest

from linkqa.plans import reliability as rel
from linkqa.plans import stored_predictions as sp


def _evaluated(spark, root):
    """The distinct predictions with a label, by run."""
    runs = defaultdict(set)
    for r in spark.read.parquet(f"{root}/match_predictions.parquet").collect():
        if r.label is not None:
            runs[r.model_run_id].add((r.pair_id, r.scored_at, r.label, r.prediction, r.probability))
    return runs


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_calibration_is_the_best_rising_function(spark, request, tables):
    """Against the minimax formula: the largest over starts of the smallest mean over ends."""
    root = request.getfixturevalue(tables)
    got = defaultdict(list)
    for r in rel.calibrated_match_probabilities(spark, root).collect():
        got[r.model_run_id].append((r.from_probability, r.to_probability, r.rows, r.matches, r.match_rate))
    for run, rows in _evaluated(spark, root).items():
        usable = sorted((p, y) for *_, y, _, p in rows if p is not None and 0 <= p <= 1 and y in (0, 1))
        if not usable:
            assert run not in got
            continue
        points = sorted({p for p, _ in usable})
        n = np.array([Counter(p for p, _ in usable)[p] for p in points]) if len(points) < 50 else np.unique([p for p, _ in usable], return_counts=True)[1]
        hits = np.bincount(np.searchsorted(points, [p for p, _ in usable]), [y for _, y in usable], len(points))
        sums, counts = np.concatenate([[0], np.cumsum(hits)]), np.concatenate([[0], np.cumsum(n)])
        lowest = np.full(len(points), -np.inf)
        for start in range(len(points)):
            means = (sums[start + 1 :] - sums[start]) / (counts[start + 1 :] - counts[start])
            lowest[start:] = np.maximum(lowest[start:], np.minimum.accumulate(means[::-1])[::-1])
        own = sorted(got[run])
        assert sum(r[2] for r in own) == len(usable) and all(a[4] < b[4] and a[1] < b[0] for a, b in zip(own, own[1:]))
        for p, rate in zip(points, lowest):
            assert next(r for r in own if r[0] <= p <= r[1])[4] == pytest.approx(rate)


def test_intervals_match_plain_resampling(spark, odd):
    figures = {r.model_run_id: r for r in sp.weighted_metrics(spark, odd).collect()}
    got = defaultdict(dict)
    for r in rel.run_metric_intervals(spark, odd).collect():
        got[r.model_run_id][r.metric] = r
        exact = figures[r.model_run_id][r.metric]
        assert r.estimate == (None if exact is None else pytest.approx(exact))
        assert (r.low is None) == (exact is None) and (exact is None or r.low <= r.high)
    rng = np.random.default_rng(5)
    runs = _evaluated(spark, odd)
    assert got.keys() == runs.keys()
    for run, rows in runs.items():
        right = defaultdict(list)
        for pair, _, label, prediction, _ in rows:
            right[pair].append(label == prediction)
        hits, sizes = np.array([sum(x) for x in right.values()]), np.array([len(x) for x in right.values()])
        drawn = rng.integers(0, len(hits), (4000, len(hits)))
        low, high = np.quantile(hits[drawn].sum(axis=1) / sizes[drawn].sum(axis=1), (0.025, 0.975))
        r, allowed = got[run]["accuracy"], 0.15 * (high - low) + 1 / len(hits)
        assert r.pairs == len(hits) and abs(r.low - low) <= allowed and abs(r.high - high) <= allowed


def test_review_sample_stands_for_all_pairs(spark, small):
    rows = rel.match_review_sample(spark, small, per_stratum=50).collect()
    pairs = spark.read.parquet(f"{small}/deed_pairs.parquet").select("pair_id").distinct().count()
    assert len({r.pair_id for r in rows}) == len(rows) and sum(r.weight for r in rows) == pytest.approx(pairs)
    sizes = Counter(r.stratum for r in rows)
    assert all(n == min(50, next(r.stratum_pairs for r in rows if r.stratum == s)) for s, n in sizes.items()) and len(sizes) == 4
    again = rel.match_review_sample(spark, small, per_stratum=50).collect()
    other = rel.match_review_sample(spark, small, per_stratum=50, seed=2).collect()
    assert set(rows) == set(again) != set(other)


def test_feature_importance(spark, small):
    rows = rel.forest_feature_importance(spark, small).collect()
    assert [r.position for r in rows] == list(range(5)) and len({r.accuracy for r in rows}) == 1
    assert all(r.importance == pytest.approx(r.accuracy - r.shuffled_accuracy) for r in rows)
    assert max(r.importance for r in rows) > 0


def test_feature_importance_without_pairs(spark, small, tmp_path):
    spark.read.parquet(f"{small}/deed_pairs.parquet").limit(0).write.parquet(f"{tmp_path}/deed_pairs.parquet")
    rows = rel.forest_feature_importance(spark, str(tmp_path)).collect()
    assert [(r.test_rows, r.accuracy, r.shuffled_accuracy, r.importance) for r in rows] == [(0, None, None, None)] * 5
