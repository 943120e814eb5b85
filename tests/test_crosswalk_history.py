import pytest

from linkqa.plans import crosswalk_history as ch
from linkqa.session import fresh_path
from linkqa.sources.tables import read_table
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("tables", ["small", "odd"])
def test_matches_sql(spark, request, tables):
    root = request.getfixturevalue(tables)
    assert_matches_sql(ch.crosswalk_conflicts(spark, root), root, ch.CROSSWALK_CONFLICTS_SQL)
    assert_matches_sql(ch.crosswalk_changes(spark, root), root, ch.CROSSWALK_CHANGES_SQL)


def test_rerun_adds_nothing_and_exchanged_runs_mirror(spark, odd):
    table, runs = fresh_path(spark, "changes"), ch.latest_runs(read_table(spark, odd, "crosswalk_runs"), 2)
    first = sorted(map(tuple, ch.crosswalk_changes(spark, odd, table).collect()))
    again = sorted(map(tuple, ch.crosswalk_changes(spark, odd, table, *runs).collect()))
    assert first == again and spark.read.parquet(table).count() == len(first)
    back = ch.crosswalk_changes(spark, odd, table, *runs[::-1]).collect()
    other = {"appeared": "vanished", "vanished": "appeared", "moved": "moved"}
    key = lambda r: (r[0], r[1])
    assert sorted(((r[0], r[1], other[r[2]], r[4], r[3]) for r in back), key=key) == sorted(first, key=key)


def test_one_run_and_no_run(spark, odd, tmp_path):
    runs = read_table(spark, odd, "crosswalk_runs")
    for name, rows in (("one", runs.where(runs.crosswalk_run_id == ch.latest_runs(runs, 1)[0])), ("none", runs.limit(0))):
        rows.write.parquet(f"{tmp_path}/{name}/crosswalk_runs.parquet")
        changes = ch.crosswalk_changes(spark, f"{tmp_path}/{name}").collect()
        assert {r.change for r in changes} == ({"appeared"} if name == "one" else set())
    assert ch.crosswalk_conflicts(spark, f"{tmp_path}/none").isEmpty()
