"""Even shards that keep linked documents together, by balanced label propagation.

Documents that share a link value (equal texts, say) should lie in one shard. Linked documents
start dealt out evenly and then move, in rounds, towards the shard that most of their
neighbours are in (after Ugander and Backstrom, "Balanced label propagation for partitioning
massive graphs", 2013). A shard takes no more documents than it has free places or gives away
in exchange; those that gain most go first. A group that is split between a full shard and
others meets in a shard with room for all of it. Documents without a neighbour fill the places that are left, so that the
sizes of the shards differ by one row at most, whatever the links.

A link's members meet only in counts by shard, so its size doesn't matter. The driver sees a
few numbers for each shard.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.llm.support import table, unused
from linkqa.operators.running import running_totals
from linkqa.session import stored

SHARDS = 16
#: Rounds end earlier if no document moves. A link with a large part of all documents fills
#: about one shard in a round.
ROUNDS = 12


def _numbers(values: list[int]) -> Column:
    return F.array(*(F.lit(v).cast("long") for v in values))


def _loads(df: DataFrame, column: str, n: int) -> list[int]:
    found = {r[column]: r["count"] for r in df.groupBy(column).count().collect()}
    return [found.get(s, 0) for s in range(n)]


def _quotas(wanted: list[int], free: list[int]) -> list[int]:
    """How many may go from shard i to shard j, at i * shards + j: as many as come back, and
    others into the free places."""
    n, left = len(free), list(free)
    quotas = [min(w, wanted[k % n * n + k // n]) for k, w in enumerate(wanted)]
    for k, w in enumerate(wanted):
        more = min(w - quotas[k], left[k % n])
        quotas[k], left[k % n] = quotas[k] + more, left[k % n] - more
    return quotas


def _round(members: DataFrame, state: DataFrame, free: list[int], full_too: bool) -> tuple[DataFrame, bool]:
    """Let documents move once. ``full_too``: they may ask for shards without a free place, where
    they are exchanged for others. Otherwise they leave a full shard, which their neighbours
    elsewhere can't enter, if another has room for all of them."""
    shards = len(free)
    each = range(shards)
    tally = stored(
        members.join(state, "row").groupBy("link").agg(F.array(*(F.count_if(F.col("shard") == s) for s in each)).alias("near"))
    )
    votes = members.join(tally, "link").groupBy("row").agg(F.array(*(F.sum(F.col("near")[s]) for s in each)).alias("near"))
    here = F.col("near")[F.col("shard")]
    group = F.aggregate("near", F.lit(0).cast("long"), lambda a, b: a + b)
    leaves = F.lit(not full_too) & (_numbers(free)[F.col("shard")] <= 0) & (here < group) & (group <= max(free))

    def open_to(s: int) -> Column:
        """Whether a document may choose shard ``s``."""
        if full_too:
            return F.lit(True)
        return F.when(leaves, group <= free[s]).otherwise(F.lit(free[s] > 0) | (F.col("shard") == s))

    # equal votes: neighbours agree on a shard, for they have the same home
    choice = F.array_max(
        F.array(
            *(
                F.struct(
                    F.when(open_to(s), F.col("near")[s]).otherwise(-1).alias("votes"),
                    F.pmod(F.col("home") + s, F.lit(shards)).alias("turn"), F.lit(s).alias("shard"),
                )
                for s in each
            )
        )
    )
    moves = (
        state.join(votes, "row").withColumn("choice", choice).where("choice.shard != shard")
        .select(
            (F.col("shard") * shards + F.col("choice.shard")).alias("way"),
            (here - F.col("choice.votes")).alias("loss"), "home", "row",
        )
    )
    ranked = stored(running_totals(moves, ["way", "loss", "home", "row"]))
    wanted = _loads(ranked, "way", shards * shards)
    quotas = _quotas(wanted, free)
    ends = _numbers([first + q for first, q in zip(accumulate([0, *wanted]), quotas)])
    taken = ranked.where(F.col("before") < ends[F.col("way")]).select("row", F.pmod("way", F.lit(shards)).alias("to"))
    moved = state.join(taken, "row", "left").select("row", "home", F.coalesce("to", "shard").alias("shard"))
    return stored(moved), any(quotas)


def assign_shards(docs: DataFrame, links_col: str, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``docs`` without ``links_col``, with shard (from 0) and slot, the place in the shard (from 0).

    ``links_col`` holds an array of values; rows with a value in common are linked. A null array
    or value links nothing. Every row comes back, equal rows too. The order of the other columns'
    values, which must be sortable, decides between equals, so reruns agree.
    """
    others = [c for c in docs.columns if c != links_col]
    row, shard, slot = (unused(docs, n) for n in ("row", "shard", "slot"))
    numbered = stored(running_totals(docs, others, name=row))
    total = numbered.count()
    places = [total // shards + (s < total % shards) for s in range(shards)]

    links = numbered.select(
        F.col(row).alias("row"), F.explode(F.array_distinct(links_col)).alias("link")
    ).where("link is not null")
    common = stored(links.groupBy("link").count().where("count > 1").select("link"))
    members = stored(links.join(common, "link"))
    linked = members.groupBy("row").agg(F.min(F.xxhash64("link")).alias("home"))
    state = stored(
        running_totals(linked, ["row"]).select("row", "home", F.pmod("before", F.lit(shards)).cast("int").alias("shard"))
    )
    still = 0
    for i in range(rounds):
        free = [p - n for p, n in zip(places, _loads(state, "shard", shards))]
        state, moving = _round(members, state, free, full_too=i % 2 == 0)
        still = 0 if moving else still + 1
        if still == 2:
            break

    loads = _loads(state, "shard", shards)
    before = _numbers([0, *accumulate(loads)][:shards])
    together = running_totals(state, ["shard", "home", "row"]).select(
        "row", "shard", (F.col("before") - before[F.col("shard")]).alias("slot")
    )
    # the others take the free places, shard by shard
    ends = list(accumulate(p - n for p, n in zip(places, loads)))
    rest = numbered.select(F.col(row).alias("row")).join(state, "row", "left_anti")
    shard_of = sum((F.col("before") >= end).cast("int") for end in ends[:-1]) if shards > 1 else F.lit(0)
    start = _numbers([n - e for n, e in zip(loads, [0, *ends])])
    alone = running_totals(rest, ["row"]).withColumn("shard", shard_of).select(
        "row", "shard", (F.col("before") + start[F.col("shard")]).alias("slot")
    )
    where = together.unionByName(alone).toDF(row, shard, slot)
    return numbered.join(where, row).select(*others, shard, slot)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 16 shards of equal numbers of rows, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, root, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.array(F.md5(text)).alias("links"),
    )
    return assign_shards(docs, "links").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
