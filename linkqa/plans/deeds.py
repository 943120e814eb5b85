"""The two deed registries, candidate pairs and their scoring.

Registries re-send and correct deeds; the current version of a deed is its row
with the greatest ``updated_at``.  Candidate pairs proposed by blocking are
scored against the current versions of both deeds; a candidate whose deed is
missing goes to the orphan output instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from linkqa.operators.comparison import attach_deeds, date_flags, missing_side, score_columns
from linkqa.operators.graph import connected_components
from linkqa.operators.versions import latest_by_key
from linkqa.plans.ingest import current_pairs
from linkqa.session import fresh_path, stored
from linkqa.sources.schemas import DEEDS
from linkqa.sources.keyed import merge_latest, read_latest
from linkqa.sources.tables import read_table

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("pair_id", T.LongType()),
        T.StructField("src_deed_id", T.LongType()),
        T.StructField("tgt_deed_id", T.LongType()),
        T.StructField("county_code", T.StringType()),
        T.StructField("apn_lev_ratio_score", T.DoubleType()),
        T.StructField("addr_lev_ratio_score", T.DoubleType()),
        T.StructField("buyer_lev_ratio_score", T.DoubleType()),
        T.StructField("seller_lev_ratio_score", T.DoubleType()),
        T.StructField("date_interval_match", T.IntegerType()),
        T.StructField("date_exact_match", T.IntegerType()),
    ]
)
COMPARED_FIELDS = ["apn", "county_code", "situs_address", "buyer_name", "seller_name", "recording_date"]
ORPHAN_SCHEMA = "pair_id bigint, src_deed_id bigint, tgt_deed_id bigint, missing string"


def latest_deeds(deeds: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The current version of every deed, optionally only some of its columns.

    Projecting first keeps the scan and the shuffle to the needed columns; rows
    equal in deed_id and updated_at are copies, so the winner does not change."""
    if columns:
        deeds = deeds.select("deed_id", "updated_at", *[c for c in columns if c not in ("deed_id", "updated_at")])
    return latest_by_key(deeds, ["deed_id"], ["updated_at"])


def merge_deeds(deeds: DataFrame, table: str, batch: str | int) -> None:
    """Add deed versions to the deed table as one batch."""
    merge_latest(deeds.select(*DEEDS.fieldNames()), table, batch, ["deed_id"], ["updated_at"])


def read_deeds(spark: SparkSession, table: str) -> DataFrame:
    """The current version of every deed in the deed table."""
    return read_latest(spark, table, DEEDS, ["deed_id"], ["updated_at"])


def upsert_deeds(spark: SparkSession, deeds: DataFrame, table: str, batch: str = "all") -> DataFrame:
    """Merge deed versions into the deed table and return it."""
    merge_deeds(deeds, table, batch)
    return read_deeds(spark, table)


def latest_src_deeds(spark: SparkSession, root: str) -> DataFrame:
    """Side-A deed table: the current version of each deed."""
    return upsert_deeds(spark, read_table(spark, root, "src_deeds"), fresh_path(spark, "src_deeds"))


def latest_tgt_deeds(spark: SparkSession, root: str) -> DataFrame:
    """Side-B deed table: the current version of each deed."""
    return upsert_deeds(spark, read_table(spark, root, "tgt_deeds"), fresh_path(spark, "tgt_deeds"))


def registry_populations(spark: SparkSession, root: str) -> DataFrame:
    """Distinct deeds of each registry, and those with a usable parcel number."""

    def side(name: str, table: str) -> DataFrame:
        per_deed = read_table(spark, root, table).groupBy("deed_id").agg(
            F.max(F.coalesce(F.col("apn").rlike("[0-9]"), F.lit(False))).alias("eligible")
        )
        return per_deed.agg(
            F.count(F.lit(1)).alias("population"),
            F.count(F.when(F.col("eligible"), 1)).alias("eligible_population"),
        ).select(F.lit(name).alias("side"), "population", "eligible_population")

    return side("A", "src_deeds").unionByName(side("B", "tgt_deeds"))


def joined_candidates(spark: SparkSession, root: str, compared: list[str] = COMPARED_FIELDS) -> DataFrame:
    """Candidates with the ``compared`` fields of both current deeds.

    The current deeds are stored first, so that adaptive execution can split the join
    of a deed with very many candidates."""
    src, tgt = (stored(latest_deeds(read_table(spark, root, t), compared)) for t in ("src_deeds", "tgt_deeds"))
    return attach_deeds(read_table(spark, root, "candidate_pairs"), src, tgt)


def score_candidates(joined: DataFrame, out: str) -> str:
    """Write scored candidates and orphans in one pass, partitioned by outcome.

    The output is replaced as a whole at job commit, so a restarted job writes
    every pair exactly once."""
    tagged = joined.withColumn("missing", missing_side(joined))
    scored = score_columns(tagged, keep=["missing"]).withColumn(
        "outcome", F.when(F.col("missing").isNull(), "scored").otherwise("orphan")
    )
    scored.write.mode("overwrite").partitionBy("outcome").parquet(out)
    return out


def read_outcomes(spark: SparkSession, out: str) -> DataFrame:
    schema = T.StructType(
        SCORE_SCHEMA.fields + [T.StructField("missing", T.StringType()), T.StructField("outcome", T.StringType())]
    )
    return spark.read.schema(schema).parquet(out)


def candidate_pair_scores(spark: SparkSession, root: str) -> DataFrame:
    """Score every candidate pair whose deeds both exist: four ratios, two date flags."""
    out = score_candidates(joined_candidates(spark, root), fresh_path(spark, "candidate_scores"))
    return read_outcomes(spark, out).where(F.col("outcome") == "scored").select(*SCORE_SCHEMA.fieldNames())


def orphan_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Candidate pairs that cannot be scored because a deed is missing."""
    j = joined_candidates(spark, root, ["recording_date"])
    return j.select("pair_id", "src_deed_id", "tgt_deed_id", missing_side(j).alias("missing")).where(
        F.col("missing").isNotNull()
    )


def date_match_flags(spark: SparkSession, root: str) -> DataFrame:
    """Days between the two recording dates of each scorable candidate, and the flags."""
    j = joined_candidates(spark, root, ["recording_date"]).where(F.col("_has_src") & F.col("_has_tgt"))
    days = F.datediff(F.col("date_tgt"), F.col("date_src"))
    interval, exact = date_flags(days)
    return j.select("pair_id", days.alias("days_apart"), interval.alias("date_interval_match"), exact.alias("date_exact_match"))


def candidate_coverage_by_county(spark: SparkSession, root: str) -> DataFrame:
    """Current side-A deeds per county and how many received a candidate."""
    deeds = latest_deeds(read_table(spark, root, "src_deeds"), ["county_code"]).select("deed_id", "county_code")
    per_deed = read_table(spark, root, "candidate_pairs").groupBy("src_deed_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    j = deeds.join(per_deed, deeds["deed_id"] == per_deed["src_deed_id"], "left")
    return j.groupBy("county_code").agg(
        F.count(F.lit(1)).alias("deeds"),
        F.count("src_deed_id").alias("with_candidate"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("candidates"),
    ).withColumn("coverage", F.col("with_candidate") / F.col("deeds"))


def approx_median_price_by_county(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median sale price of current side-A deeds per county."""
    deeds = latest_deeds(read_table(spark, root, "src_deeds"), ["county_code", "sale_amount"]).where(
        F.col("sale_amount") > 0
    )
    return deeds.groupBy("county_code").agg(
        F.count(F.lit(1)).alias("deeds"),
        F.percentile_approx(F.col("sale_amount").cast("double"), 0.5, accuracy).alias("median_price"),
    )


def parcel_match_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Deed keys linked transitively by identical parcel numbers, as clusters."""
    compared = ("pair_id", "scored_at", "batch_id", "apn_lev_ratio_score", "src_deed_key", "tgt_deed_key")
    cur = current_pairs(read_table(spark, root, "deed_pairs").select(*compared)).where(F.col("apn_lev_ratio_score") == 0)
    edges = cur.select(
        F.concat(F.lit("A:"), "src_deed_key").alias("a"), F.concat(F.lit("B:"), "tgt_deed_key").alias("b")
    )
    # both sides stored: the join of a very large cluster can then be split
    comp = stored(connected_components(edges, "a", "b"))
    sizes = stored(comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size")))
    return comp.join(sizes, "component").select("node", F.col("component").alias("cluster_id"), "cluster_size")


_LATEST = """
  SELECT * FROM {t} QUALIFY row_number() OVER (PARTITION BY deed_id ORDER BY updated_at DESC) = 1
"""

LATEST_SRC_DEEDS_SQL = _LATEST.format(t="src_deeds")
LATEST_TGT_DEEDS_SQL = _LATEST.format(t="tgt_deeds")

REGISTRY_POPULATIONS_SQL = """
SELECT 'A' AS side, CAST(count(DISTINCT deed_id) AS BIGINT) AS population,
       CAST(count(DISTINCT CASE WHEN regexp_matches(apn, '[0-9]') THEN deed_id END) AS BIGINT) AS eligible_population
FROM src_deeds
UNION ALL
SELECT 'B', CAST(count(DISTINCT deed_id) AS BIGINT),
       CAST(count(DISTINCT CASE WHEN regexp_matches(apn, '[0-9]') THEN deed_id END) AS BIGINT)
FROM tgt_deeds
"""

ORPHAN_CANDIDATES_SQL = """
SELECT c.pair_id, c.src_deed_id, c.tgt_deed_id,
       CASE WHEN s.deed_id IS NULL AND t.deed_id IS NULL THEN 'both'
            WHEN s.deed_id IS NULL THEN 'src' ELSE 'tgt' END AS missing
FROM candidate_pairs c
LEFT JOIN (SELECT DISTINCT deed_id FROM src_deeds) s ON s.deed_id = c.src_deed_id
LEFT JOIN (SELECT DISTINCT deed_id FROM tgt_deeds) t ON t.deed_id = c.tgt_deed_id
WHERE s.deed_id IS NULL OR t.deed_id IS NULL
"""

DATE_MATCH_FLAGS_SQL = """
WITH s AS (""" + _LATEST.format(t="src_deeds") + """), t AS (""" + _LATEST.format(t="tgt_deeds") + """)
SELECT c.pair_id, CAST(t.recording_date - s.recording_date AS INTEGER) AS days_apart,
       CAST(abs(t.recording_date - s.recording_date) <= 30 AS INTEGER) AS date_interval_match,
       CAST(t.recording_date = s.recording_date AS INTEGER) AS date_exact_match
FROM candidate_pairs c JOIN s ON s.deed_id = c.src_deed_id JOIN t ON t.deed_id = c.tgt_deed_id
"""

CANDIDATE_COVERAGE_BY_COUNTY_SQL = """
WITH d AS (""" + _LATEST.format(t="src_deeds") + """),
n AS (SELECT src_deed_id, count(*) AS n FROM candidate_pairs GROUP BY 1)
SELECT d.county_code, CAST(count(*) AS BIGINT) AS deeds, CAST(count(n.src_deed_id) AS BIGINT) AS with_candidate,
       CAST(coalesce(sum(n.n), 0) AS BIGINT) AS candidates, count(n.src_deed_id) / count(*) AS coverage
FROM d LEFT JOIN n ON n.src_deed_id = d.deed_id GROUP BY d.county_code
"""
