"""Linking the registries by names and addresses alone: no given candidates, labels or parcel numbers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.functions.columns import digits_only, lev_ratio
from linkqa.operators.assignment import best_one_to_one
from linkqa.operators.similarity import similar_pairs, words_of
from linkqa.plans.crosswalk import registry_sides
from linkqa.plans.deeds import latest_deeds
from linkqa.plans.profiling import build_profile_report
from linkqa.session import fresh_path, materialize
from linkqa.sources.sinks import publish_reports
from linkqa.sources.tables import read_table
from linkqa.spec import Characteristic, LinkageSpec

TEXTS = ["situs_address", "buyer_name", "seller_name"]
LEAST_SIMILARITY = 0.5

# What the linkage report states: sample = links; for parcel_match, avg = share of links whose parcel numbers agree.
TEXT_LINKAGE = LinkageSpec(
    name="registry_linkage_by_text",
    version="1",
    methodology="WeightedWords",
    source_name="A",
    target_name="B",
    characteristics=(Characteristic("similarity", 1.0), Characteristic("parcel_match", 1.0)),
)


def registry_candidate_search(spark: SparkSession, root: str, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Deeds of both registries whose names and addresses share enough words, rare words counting more."""
    a, b = (
        latest_deeds(read_table(spark, root, t), TEXTS).select(F.col("deed_id").alias("id"), words_of(*TEXTS).alias("words"))
        for t in ("src_deeds", "tgt_deeds")
    )
    return similar_pairs(a, b, least).select(F.col("id_a").alias("src_deed_id"), F.col("id_b").alias("tgt_deed_id"), "similarity")


def registry_linkage_by_text(
    spark: SparkSession, root: str, table: str | None = None, store: str | None = None,
    least: float = LEAST_SIMILARITY, run_time: dt.datetime | None = None,
) -> DataFrame:
    """Link each deed to one of the other registry at most, so that the links' similarities sum to
    nearly the most possible, and audit the links by their parcel numbers.

    The links are written to ``table``; a report with both populations, the number of links and the
    share whose parcel numbers agree goes to the report store."""
    found = registry_candidate_search(spark, root, least).toDF("a", "b", "weight")
    links = best_one_to_one(found, least).toDF("src_deed_id", "tgt_deed_id", "similarity")
    for side in ("src", "tgt"):
        parcels = latest_deeds(read_table(spark, root, f"{side}_deeds"), ["apn"])
        links = links.join(parcels.select(F.col("deed_id").alias(f"{side}_deed_id"), digits_only("apn").alias(f"apn_{side}")), f"{side}_deed_id")
    match = (lev_ratio("apn_src", "apn_tgt") == 0).cast("int")
    table = table or fresh_path(spark, "crosswalk")
    links.select("src_deed_id", "tgt_deed_id", "similarity", match.alias("parcel_match")).write.mode("overwrite").parquet(table)

    written = spark.read.schema("src_deed_id long, tgt_deed_id long, similarity double, parcel_match int").parquet(table)
    agreed = written.select("similarity", F.coalesce("parcel_match", F.lit(0)).alias("parcel_match"))
    report = build_profile_report(agreed, TEXT_LINKAGE, run_time, **registry_sides(spark, root, TEXT_LINKAGE))
    publish_reports(materialize(report), store or fresh_path(spark, "reports"))
    return written
