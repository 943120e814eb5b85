import re

import pytest

from linkqa.operators.graph import connected_components
from linkqa.plans import deeds as dd
from linkqa.plans import ingest as ig
from linkqa.session import fresh_path
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [
    (ig.scored_pairs_ingest, ig.SCORED_PAIRS_INGEST_SQL),
    (ig.scored_pairs_quarantine, ig.SCORED_PAIRS_QUARANTINE_SQL),
    (ig.current_pair_scores, ig.CURRENT_PAIR_SCORES_SQL),
    (ig.rescored_pairs, ig.RESCORED_PAIRS_SQL),
    (ig.late_pair_rows, ig.LATE_PAIR_ROWS_SQL),
    (ig.match_rate_by_county, ig.MATCH_RATE_BY_COUNTY_SQL),
    (dd.latest_src_deeds, dd.LATEST_SRC_DEEDS_SQL),
    (dd.latest_tgt_deeds, dd.LATEST_TGT_DEEDS_SQL),
    (dd.registry_populations, dd.REGISTRY_POPULATIONS_SQL),
    (dd.orphan_candidates, dd.ORPHAN_CANDIDATES_SQL),
    (dd.date_match_flags, dd.DATE_MATCH_FLAGS_SQL),
    (dd.candidate_coverage_by_county, dd.CANDIDATE_COVERAGE_BY_COUNTY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, root), root, sql)


def test_ingest_and_quarantine_partition_the_table(spark, odd):
    n = spark.read.parquet(f"{odd}/deed_pairs.parquet").count()
    assert ig.scored_pairs_ingest(spark, odd).count() + ig.scored_pairs_quarantine(spark, odd).count() == n


def test_upsert_rerun_changes_nothing(spark, odd):
    table = fresh_path(spark, "current-test")
    pairs = spark.read.schema(ig.DEED_PAIRS).parquet(f"{odd}/deed_pairs.parquet")
    first = sorted(map(tuple, ig.upsert_current_pairs(spark, pairs, table).collect()))
    second = sorted(map(tuple, ig.upsert_current_pairs(spark, pairs, table).collect()))
    assert first == second and len(first) == pairs.select("pair_id").distinct().count()


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _ratio(a, b):
    if a is None or b is None:
        return None
    n = max(len(a), len(b))
    return 0.0 if n == 0 else _lev(a, b) / n


def _norm(s):
    return None if s is None else re.sub(r"[ \t\n\x0b\f\r]+", " ", s.upper()).strip(" ")


def _digits(s):
    return None if s is None else re.sub("[^0-9]", "", s)


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_candidate_scores_against_brute_force(spark, request, scale):
    root = request.getfixturevalue(scale)
    latest = "SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY deed_id ORDER BY updated_at DESC) = 1"
    _, src = duckdb_rows(root, latest.format(t="src_deeds"))
    _, tgt = duckdb_rows(root, latest.format(t="tgt_deeds"))
    _, cands = duckdb_rows(root, "SELECT pair_id, src_deed_id, tgt_deed_id FROM candidate_pairs")
    s = {r[0]: r for r in src}
    t = {r[0]: r for r in tgt}
    got = {r.pair_id: r for r in dd.candidate_pair_scores(spark, root).collect()}
    expected = [c for c in cands if c[1] in s and c[2] in t]
    assert len(got) == len(expected)
    for pid, sid, tid in expected:
        a, b, g = s[sid], t[tid], got[pid]
        assert g.county_code == a[2]
        want = [
            _ratio(_digits(a[1]), _digits(b[1])),
            _ratio(_norm(a[3]), _norm(b[3])),
            _ratio(_norm(a[4]), _norm(b[4])),
            _ratio(_norm(a[5]), _norm(b[5])),
        ]
        have = [g.apn_lev_ratio_score, g.addr_lev_ratio_score, g.buyer_lev_ratio_score, g.seller_lev_ratio_score]
        for w, h in zip(want, have):
            assert (w is None and h is None) or abs(w - h) < 1e-12, (pid, want, have)
        if a[6] is None or b[6] is None:
            assert g.date_exact_match is None and g.date_interval_match is None
        else:
            days = (b[6] - a[6]).days
            assert g.date_exact_match == int(days == 0) and g.date_interval_match == int(abs(days) <= 30)


def test_every_candidate_is_scored_or_orphaned(spark, odd):
    n = spark.read.parquet(f"{odd}/candidate_pairs.parquet").count()
    assert dd.candidate_pair_scores(spark, odd).count() + dd.orphan_candidates(spark, odd).count() == n


def _components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), []).append(x)
    return {x: (min(g), len(g)) for g in groups.values() for x in g}


def test_connected_components_chain_and_star(spark):
    # a long chain, a star and a separate pair
    edges = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(40)] + [("s", f"x{i}") for i in range(10)] + [("p", "q")]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    want = _components(edges)
    assert got == {k: v[0] for k, v in want.items()}


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_connected_components_random_graphs(spark, seed):
    import random

    rnd = random.Random(seed)
    nodes = [f"k{i:03d}" for i in range(rnd.randint(20, 80))]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(rnd.randint(10, 90))]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: r.component for r in connected_components(df, "a", "b").collect()}
    assert got == {k: v[0] for k, v in _components(edges).items()}


@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_parcel_clusters_against_union_find(spark, request, scale):
    root = request.getfixturevalue(scale)
    _, edges = duckdb_rows(root, """
        SELECT 'A:' || src_deed_key, 'B:' || tgt_deed_key FROM deed_pairs
        QUALIFY row_number() OVER (PARTITION BY pair_id ORDER BY scored_at DESC, batch_id DESC) = 1
           AND apn_lev_ratio_score = 0""")
    edges = [e for e in edges if e[1] is not None]
    want = _components(edges)
    got = {r.node: (r.cluster_id, r.cluster_size) for r in dd.parcel_match_clusters(spark, root).collect()}
    assert got == want


def test_median_price_rank_bound(spark, small):
    got = {r.county_code: r for r in dd.approx_median_price_by_county(spark, small).collect()}
    _, rows = duckdb_rows(small, """
        SELECT county_code, CAST(sale_amount AS DOUBLE) FROM src_deeds
        QUALIFY row_number() OVER (PARTITION BY deed_id ORDER BY updated_at DESC) = 1""")
    by = {}
    for c, v in rows:
        if v is not None and v > 0:
            by.setdefault(c, []).append(v)
    assert set(got) == set(by)
    for c, vals in by.items():
        vals.sort()
        r = got[c]
        assert r.deeds == len(vals) and r.median_price in vals
        tol = max(1, 0.01 * len(vals))
        mid = (len(vals) + 1) / 2
        lo = vals.index(r.median_price) + 1
        hi = len(vals) - vals[::-1].index(r.median_price)
        assert lo - tol <= mid <= hi + tol
