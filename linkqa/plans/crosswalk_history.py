"""What changed between crosswalk runs, and which links of a run are doubtful.

Both jobs look at every link from both of its deeds, so a link can appear twice: once for
side A (``src_deed_id``) and once for side B (``tgt_deed_id``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from linkqa.session import fresh_path, stored
from linkqa.sources.tables import read_table

SIDES = {"A": ("src_deed_id", "tgt_deed_id"), "B": ("tgt_deed_id", "src_deed_id")}
# A tenth of the forest's 256 trees.
CLOSE_VOTES = 25


def latest_runs(runs: DataFrame, n: int) -> list[str]:
    """The ``n`` greatest run ids, the greatest first."""
    return [r[0] for r in runs.select("crosswalk_run_id").distinct().orderBy(F.desc("crosswalk_run_id")).limit(n).collect()]


def by_deed(run: DataFrame) -> DataFrame:
    """Each pair of a run twice, from the view of either deed: side, deed_id, other, place.

    Places are in the order of preference: most votes, then the smallest pair id."""
    sides = F.array(*(F.struct(F.lit(s).alias("side"), F.col(own).alias("deed_id"), F.col(other).alias("other")) for s, (own, other) in SIDES.items()))
    place = F.struct("votes_1", (-F.col("pair_id")).alias("id"))
    return run.select(F.explode(sides).alias("s"), place.alias("place"), "linked").select("s.*", "place", "linked")


def counterparts(run: DataFrame) -> DataFrame:
    """The linked counterpart of every linked deed: side, deed_id, place, other."""
    best = by_deed(run).where("linked").groupBy("side", "deed_id").agg(F.max(F.struct("place", "other")).alias("b"))
    return best.select("side", "deed_id", "b.*")


def crosswalk_conflicts(spark: SparkSession, root: str, run_id: str | None = None, within: int = CLOSE_VOTES) -> DataFrame:
    """Linked deeds with another counterpart that has at most ``within`` votes fewer, or more.

    Covers the run ``run_id``, by default the latest."""
    runs = read_table(spark, root, "crosswalk_runs")
    run = runs.where(F.col("crosswalk_run_id") == (run_id or next(iter(latest_runs(runs, 1)), "")))
    # stored, so that the join of a deed with very many pairs can be split
    links = stored(counterparts(run).select("side", "deed_id", F.col("place").alias("link"), F.col("other").alias("linked_deed_id")))
    rivals = stored(by_deed(run).drop("linked")).join(links, ["side", "deed_id"]).where("other != linked_deed_id")
    close = rivals.groupBy("side", "deed_id", "link", "linked_deed_id").agg(F.max(F.struct("place", "other")).alias("r"))
    return close.where(F.col("r.place.votes_1") >= F.col("link.votes_1") - within).select(
        "side", "deed_id", (-F.col("link.id")).alias("linked_pair_id"), "linked_deed_id", F.col("link.votes_1").alias("linked_votes"),
        (-F.col("r.place.id")).alias("rival_pair_id"), F.col("r.other").alias("rival_deed_id"), F.col("r.place.votes_1").alias("rival_votes"),
    )


def link_changes(runs: DataFrame, current: str, previous: str | None) -> DataFrame:
    """Deeds whose counterpart differs between two runs."""
    now, before = (
        counterparts(runs.where(F.col("crosswalk_run_id") == (r or ""))).select("side", "deed_id", F.col("other").alias(name))
        for r, name in ((current, "current_deed_id"), (previous, "previous_deed_id"))
    )
    change = F.when(F.col("previous_deed_id").isNull(), "appeared").when(F.col("current_deed_id").isNull(), "vanished").otherwise("moved")
    both = now.join(before, ["side", "deed_id"], "full").where(~F.col("current_deed_id").eqNullSafe(F.col("previous_deed_id")))
    return both.select("side", "deed_id", change.alias("change"), "previous_deed_id", "current_deed_id")


def crosswalk_changes(
    spark: SparkSession, root: str, table: str | None = None, current: str | None = None, previous: str | None = None
) -> DataFrame:
    """Links that appeared, vanished or moved, by default between the two latest runs.

    They are added to ``table`` as the partition of these two runs, which a rerun replaces."""
    runs = read_table(spark, root, "crosswalk_runs")
    latest = [*latest_runs(runs, 2), None, None]
    current, previous = (current, previous) if current else latest[:2]
    table = table or fresh_path(spark, "crosswalk_changes")
    changes = link_changes(runs, current, previous)
    of_runs = {"current_run": F.lit(current or "none"), "previous_run": F.lit(previous or "none")}
    changes.withColumns(of_runs).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*of_runs).parquet(table)
    written = spark.read.schema(StructType([*changes.schema.fields, *(StructField(c, StringType()) for c in of_runs)])).parquet(table)
    return written.where((F.col("current_run") == of_runs["current_run"]) & (F.col("previous_run") == of_runs["previous_run"])).select(changes.columns)


_BY_DEED = """
runs AS (SELECT DISTINCT crosswalk_run_id AS run, pair_id, src_deed_id, tgt_deed_id, votes_1, linked FROM crosswalk_runs),
deeds AS (
  SELECT run, 'A' AS side, src_deed_id AS deed_id, tgt_deed_id AS other, pair_id, votes_1, linked FROM runs
  UNION ALL SELECT run, 'B', tgt_deed_id, src_deed_id, pair_id, votes_1, linked FROM runs),
links AS (SELECT * FROM deeds WHERE linked
  QUALIFY row_number() OVER (PARTITION BY run, side, deed_id ORDER BY votes_1 DESC, pair_id) = 1)
"""

CROSSWALK_CONFLICTS_SQL = f"""
WITH {_BY_DEED}
SELECT l.side, l.deed_id, l.pair_id AS linked_pair_id, l.other AS linked_deed_id, l.votes_1 AS linked_votes,
       r.pair_id AS rival_pair_id, r.other AS rival_deed_id, r.votes_1 AS rival_votes
FROM links l JOIN deeds r ON l.run = r.run AND l.side = r.side AND l.deed_id = r.deed_id AND l.other <> r.other
WHERE l.run = (SELECT max(run) FROM runs)
QUALIFY row_number() OVER (PARTITION BY l.side, l.deed_id ORDER BY r.votes_1 DESC, r.pair_id) = 1
  AND r.votes_1 >= l.votes_1 - 25
"""

CROSSWALK_CHANGES_SQL = f"""
WITH {_BY_DEED},
latest AS (SELECT run, row_number() OVER (ORDER BY run DESC) AS n FROM (SELECT DISTINCT run FROM runs)),
now AS (SELECT * FROM links WHERE run = (SELECT run FROM latest WHERE n = 1)),
before AS (SELECT * FROM links WHERE run = (SELECT run FROM latest WHERE n = 2))
SELECT side, deed_id,
       CASE WHEN before.other IS NULL THEN 'appeared' WHEN now.other IS NULL THEN 'vanished' ELSE 'moved' END AS change,
       before.other AS previous_deed_id, now.other AS current_deed_id
FROM now FULL JOIN before USING (side, deed_id) WHERE now.other IS DISTINCT FROM before.other
"""
