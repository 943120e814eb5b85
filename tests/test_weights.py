from itertools import product

import numpy as np
import pytest

from linkqa.plans import weights as wt
from linkqa.session import fresh_path


def test_known_weights_are_found():
    """Exact counts of patterns that given shares make, some comparisons missing."""
    rng, share, n = np.random.default_rng(2), 0.3, 5_000_000
    m = {c: np.array([0.9, 0.1]) if len(l) == 2 else np.array([0.7, 0.2, 0.1]) for c, l in wt.LEVELS.items()}
    u = {c: np.array([x, 1 - x]) if len(wt.LEVELS[c]) == 2 else np.array([0.05, 0.15, 0.8]) for c, x in zip(wt.LEVELS, rng.uniform(0.05, 0.3, 5))}
    patterns = []
    for levels in product(*([*range(len(l)), None] for l in wt.LEVELS.values())):
        known = [(c, i) for c, i in zip(wt.LEVELS, levels) if i is not None]
        missing = 0.98 ** len(known) * 0.02 ** (len(levels) - len(known))
        p = share * np.prod([m[c][i] for c, i in known]) + (1 - share) * np.prod([u[c][i] for c, i in known])
        patterns.append(({c: None if i is None else wt.LEVELS[c][i] for c, i in zip(wt.LEVELS, levels)}, round(n * p * missing)))
    found = wt.fit_patterns(patterns)
    assert found.match_share == pytest.approx(share, rel=0.01)
    for c in wt.LEVELS:
        assert found.m[c] == pytest.approx(m[c], rel=0.01) and found.u[c] == pytest.approx(u[c], rel=0.01)


def test_rows_and_pair_table(spark, small):
    table = fresh_path(spark, "weights")
    rows = wt.label_free_match_weights(spark, small, table).collect()
    assert [(r.comparison, r.level) for r in rows] == [(c, l) for c in wt.LEVELS for l in wt.LEVELS[c]]
    for c in wt.LEVELS:
        own = [r for r in rows if r.comparison == c]
        assert sum(r.m for r in own) == pytest.approx(1) and sum(r.u for r in own) == pytest.approx(1)
    parcel = next(r for r in rows if r.comparison == wt.PARCEL and r.level == "agree")
    assert parcel.m > parcel.u and all(r.weight == pytest.approx(np.log2(r.m / r.u)) for r in rows)
    pairs = spark.read.parquet(table)
    assert pairs.count() == spark.read.parquet(f"{small}/deed_pairs.parquet").select("pair_id").distinct().count()
    # at the maximum, the mean probability is the share of matches
    assert pairs.agg({"match_probability": "avg"}).first()[0] == pytest.approx(rows[0].match_share, rel=1e-3)


def test_no_pairs(spark, small, tmp_path):
    spark.read.parquet(f"{small}/deed_pairs.parquet").limit(0).write.parquet(f"{tmp_path}/deed_pairs.parquet")
    rows = wt.label_free_match_weights(spark, str(tmp_path)).collect()
    assert len(rows) == 11 and all(r.weight == 0 and r.match_share is None for r in rows)
