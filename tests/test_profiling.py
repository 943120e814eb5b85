import math

import pytest

from linkqa.plans import profiling as pr
from linkqa.session import fresh_path
from tests.oracle import assert_matches_sql, duckdb_rows

CASES = [
    (pr.score_profile, pr.SCORE_PROFILE_SQL),
    (pr.profile_by_county, pr.PROFILE_BY_COUNTY_SQL),
    (pr.batch_score_profile, pr.BATCH_SCORE_PROFILE_SQL),
    (lambda spark, root: pr.report_sink_roundtrip(spark, root).drop("run_time"), pr.REPORT_SINK_ROUNDTRIP_SQL),
    (pr.score_histogram, pr.SCORE_HISTOGRAM_SQL),
    (pr.score_drift_by_month, pr.SCORE_DRIFT_BY_MONTH_SQL),
    (pr.score_distribution_by_label, pr.SCORE_DISTRIBUTION_BY_LABEL_SQL),
    (pr.label_balance_by_county, pr.LABEL_BALANCE_BY_COUNTY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["tiny", "odd"])
def test_matches_sql(spark, request, scale, query, sql):
    root = request.getfixturevalue(scale)
    assert_matches_sql(query(spark, root), root, sql)


def test_profile_scans_pairs_once(spark, tiny):
    plan = pr.score_profile(spark, tiny)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("deed_pairs.parquet") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_nests_statistics_and_keeps_nulls(spark, odd):
    report = pr.score_profile_report(spark, odd).collect()
    assert len(report) == 1
    r = report[0]
    assert (r["name"], r["version"], r["methodology"]) == ("deed_score_profile", "1", None)
    assert r["label"] is None and r["performance"] is None
    assert r["source"]["name"] == "B" and r["source"]["population"] is None
    names = [c["name"] for c in r["characteristics"]]
    assert names == ["apn_lev_ratio_score", "addr_lev_ratio_score", "buyer_lev_ratio_score", "seller_lev_ratio_score"]
    for c in r["characteristics"]:
        assert c["avg"] == c["mean"] and c["hits"] <= c["sample"]


def test_report_store_replaces_same_run_and_keeps_two_runs(spark, tiny):
    import datetime as dt

    store = fresh_path(spark, "reports-test")
    t1 = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 1, 2, tzinfo=dt.timezone.utc)
    pr.profile_report_job(spark, tiny, store, t1)
    pr.profile_report_job(spark, tiny, store, t1)
    assert pr.read_reports(spark, store).count() == 1
    pr.profile_report_job(spark, tiny, store, t2)
    assert pr.read_reports(spark, store).count() == 2


def test_batch_profile_rerun_skips_written_batches(spark, tiny):
    sink = fresh_path(spark, "batch-test")
    first = pr.batch_score_profile_job(spark, tiny, sink).count()
    second = pr.batch_score_profile_job(spark, tiny, sink).count()
    assert first == second > 0


def test_quantiles_within_rank_bounds(spark, small):
    got = pr.approx_score_quantiles(spark, small).collect()
    _, vals = duckdb_rows(small, "SELECT apn_lev_ratio_score, addr_lev_ratio_score, buyer_lev_ratio_score, seller_lev_ratio_score FROM deed_pairs")
    cols = ["apn_lev_ratio_score", "addr_lev_ratio_score", "buyer_lev_ratio_score", "seller_lev_ratio_score"]
    for r in got:
        xs = [v[cols.index(r["name"])] for v in vals if v[cols.index(r["name"])] is not None]
        n, v, q = len(xs), r["value"], r["q"]
        assert v in xs
        assert sum(x <= v for x in xs) >= (q - 0.001) * n
        assert sum(x < v for x in xs) <= (q + 0.001) * n


def test_distinct_estimates_within_bounds(spark, small):
    got = {r["county_code"]: r for r in pr.approx_distinct_deeds_by_county(spark, small).collect()}
    _, exact = duckdb_rows(small, "SELECT county_code, count(*), count(DISTINCT src_deed_key), count(DISTINCT tgt_deed_key) FROM deed_pairs GROUP BY 1")
    assert len(got) == len(exact)
    for county, pairs, s, t in exact:
        r = got[county]
        assert r["pairs"] == pairs
        for est, ex in ((r["src_deeds_est"], s), (r["tgt_deeds_est"], t)):
            assert abs(est - ex) <= (2 if ex < 40 else 0.05 * ex)


def test_sampled_profile_within_bounds(spark, small):
    got = pr.sampled_score_profile(spark, small).collect()
    _, (n,) = duckdb_rows(small, "SELECT count(*) FROM deed_pairs")[0], duckdb_rows(small, "SELECT count(*) FROM deed_pairs")[1][0]
    for r in got:
        assert abs(r["sampled_rows"] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 1
        assert r["est_hits"] == r["hits"] * 100


def test_every_run_gives_a_report(spark, tiny):
    from linkqa.sources.schemas import TABLES

    store, root = fresh_path(spark, "reports-test"), fresh_path(spark, "tables-test")
    for _ in range(2):
        assert pr.profile_report_job(spark, tiny, store).count() == 1
    times = [r.run_time for r in pr.read_reports(spark, store).collect()]
    assert len(set(times)) == 2
    # a table without rows is reported, too
    spark.createDataFrame([], TABLES["deed_pairs"]).write.parquet(f"{root}/deed_pairs.parquet")
    spark.read.parquet(f"{tiny}/linkage_specs.parquet").write.parquet(f"{root}/linkage_specs.parquet")
    assert [c["sample"] for c in pr.profile_report_job(spark, root, store).first()["characteristics"]] == [0] * 4
