"""Exact search for the vectors with the largest inner products, by KD-trees on shards.

Near vectors share a shard: the shards are the leaves of a tree whose median splits are learnt from
a sample. A shard's task builds a tree over all its vectors: they are split at the median of their
widest dimension, and every node keeps the tightest box around its vectors. A box bounds the inner
product of a query with all that lies in it, so the nodes are visited from the best bound on, until
no bound reaches the k-th best score.

Each query first searches the shard that it lies in. The k-th score found there goes with it to
those other shards whose own box reaches it. So every vector is shuffled twice, whatever the number
of queries, and queries only meet shards that may hold something for them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkqa.llm.support import complete, in_steps, table
from linkqa.session import stored

#: Vectors in a shard, in a leaf of its tree, and at most in the sample that shapes the shards.
SHARD, LEAF, SAMPLE = 20_000, 128, 20_000
#: Queries and boxes of shards that are compared at once.
BLOCK, PAGE = 2_000, 1_000


class Tree:
    """A KD-tree over the rows of ``vectors``, whole numbers in a float64 or object array."""

    def __init__(self, vectors: np.ndarray, names: np.ndarray):
        order, self.nodes, low, high = np.arange(len(vectors)), [], [], []
        todo = [(0, len(vectors), -1)]
        while todo:
            start, end, parent = todo.pop()
            own = vectors[order[start:end]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            if parent >= 0:
                self.nodes[parent][2].append(len(self.nodes))
            self.nodes.append((start, end, []))
            widths = high[-1] - low[-1]
            if end - start > LEAF and widths.max() > 0:
                middle = (end - start) // 2
                order[start:end] = order[start:end][np.argsort(own[:, np.argmax(widths)], kind="stable")]
                todo += [(start, start + middle, len(self.nodes) - 1), (start + middle, end, len(self.nodes) - 1)]
        self.vectors, self.names = vectors[order], names[order]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """For each query and node, a number that no inner product in the node exceeds."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T

    def best(self, query: np.ndarray, bounds: np.ndarray, name: int, k: int, least) -> list[tuple]:
        """Up to k pairs (score, -name) of others than ``name``, from the best down. Of scores
        below ``least`` any may be missing."""
        found: list[tuple] = []
        todo = [(-bounds[0], 0)]
        while todo:
            bound, node = heapq.heappop(todo)
            if -bound < least:
                break
            start, end, parts = self.nodes[node]
            if parts:
                for part in parts:
                    heapq.heappush(todo, (-bounds[part], part))
                continue
            scores = self.vectors[start:end] @ query
            good = np.flatnonzero(scores >= least)
            if len(good) > 4 * k:
                # ties at the k-th score stay
                good = good[scores[good] >= np.sort(scores[good])[-k - 1]]
            new = ((scores[i], -int(self.names[start + i])) for i in good)
            found = heapq.nlargest(k, [*found, *(x for x in new if -x[1] != name)])
            if len(found) == k:
                least = max(least, found[-1][0])
        return found


def _rows(column: pa.Array) -> np.ndarray:
    """Lists of equal length as the rows of an array."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _splits(sample: np.ndarray, parts: int) -> list[tuple[int, int]]:
    """Dimension and value of the median splits that make ``parts`` parts, a power of two, in the
    order of a binary heap. Vectors with a smaller value go to the first part."""
    groups, splits = [sample], []
    while len(groups) < parts:
        cut = []
        for g in groups:
            widest = int(np.argmax(g.max(axis=0) - g.min(axis=0))) if len(g) else 0
            value = int(np.sort(g[:, widest])[len(g) // 2]) if len(g) else 0
            splits.append((widest, value))
            smaller = g[:, widest] < value
            cut += [g[smaller], g[~smaller]]
        groups = cut
    return splits


def _dealt(numbers: DataFrame) -> DataFrame:
    """``numbers`` with their shard: near vectors together, never many more than SHARD in one. Equal
    vectors beyond that are dealt out at random."""
    sizes = numbers.groupBy("dimensions").count().where(F.col("count") > SHARD).collect()  # few of many rows
    splits = {}
    for d, n in sizes:
        sample = numbers.where(F.col("dimensions") == d).select("vector").orderBy(F.xxhash64("name", F.lit(2))).limit(SAMPLE)
        splits[d] = _splits(np.array([r[0] for r in sample.collect()]), 1 << (-(-n // SHARD) - 1).bit_length())

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            leaf, dimensions = np.zeros(b.num_rows, np.int64), b.column(2).to_numpy()
            for d, own in splits.items():
                at = np.flatnonzero(dimensions == d)
                if not len(at):
                    continue
                rows, node = _rows(b.column(1).take(pa.array(at))), np.zeros(len(at), np.int64)
                widest, value = np.array(own, np.int64).reshape(-1, 2).T
                for _ in range(len(own).bit_length()):
                    node = 2 * node + 1 + (rows[np.arange(len(at)), widest[node]] >= value[node])
                leaf[at] = node - len(own)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(leaf)], names=["name", "vector", "dimensions", "leaf"])

    dealt = stored(numbers.mapInArrow(find, "name long, vector array<long>, dimensions int, leaf long"))
    sizes = dealt.groupBy("dimensions", "leaf").agg(F.ceil(F.count("*") / SHARD).alias("parts"))
    part = F.pmod(F.xxhash64("name"), F.col("parts"))
    return stored(dealt.join(sizes, ["dimensions", "leaf"]).select("name", "vector", "dimensions", F.xxhash64("leaf", part).alias("shard")))


_QUERY = "query long, asked long"  # a hash of the query's vector tells apart queries that share an id
_FOUND = f"{_QUERY}, vec_id long, score long, dimensions int, shard long, low array<long>, high array<long>"


def _search(vectors: DataFrame, queries: DataFrame, k: int, kind: type) -> DataFrame:
    """The k best vectors of the queries' shards, and a row with the box of every shard."""
    nothing = F.lit(None).cast("long")
    rows = vectors.select("dimensions", "shard", F.lit(False).alias("asks"), "name", "vector", nothing.alias("asked"), nothing.alias("least"))
    rows = rows.unionByName(queries.withColumn("asks", F.lit(True)))
    limit = 2**63 - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, names, held, tree = None, [], [], None
        for b in batches:
            keys = list(zip(*(b.column(i).to_pylist() for i in range(3))))
            starts = [i for i, key in enumerate(keys) if not i or key != keys[i - 1]]
            for start, end in zip(starts, [*starts[1:], b.num_rows]):
                (d, shard, asks), part, out = keys[start], b.slice(start, end - start), []
                if (d, shard) != at:
                    at, names, held, tree = (d, shard), [], [], None
                if not asks:
                    names.append(part.column(3).to_numpy())
                    held.append(_rows(part.column(4)))
                    continue
                if tree is None:
                    tree = Tree(np.concatenate(held).astype(kind), np.concatenate(names))
                    box = [[int(x) for x in side[0]] for side in (tree.low, tree.high)]
                    out.append((None, None, None, None, d, shard, *box))
                asked = _rows(part.column(4)).astype(kind)
                for i in range(0, len(asked), BLOCK):
                    bounds = tree.bounds(asked[i : i + BLOCK])
                    for j, query in enumerate(part.slice(i, BLOCK).select([3, 5, 6]).to_pylist()):
                        if query["name"] is None:
                            continue  # asks for the box alone
                        least = -np.inf if query["least"] is None else query["least"]
                        for score, name in tree.best(asked[i + j], bounds[j], query["name"], k, least):
                            out.append((query["name"], query["asked"], -name, min(max(int(score), -limit - 1), limit), None, None, None, None))
                if out:
                    kinds = [pa.int64()] * 4 + [pa.int32(), pa.int64()] + [pa.list_(pa.int64())] * 2
                    fields = [f.split()[0] for f in _FOUND.split(", ")]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names=fields)

    key = ["dimensions", "shard"]
    return stored(rows.repartition(*key).sortWithinPartitions(*key, "asks").mapInArrow(run, _FOUND))


def _reach(queries: DataFrame, boxes: DataFrame, kind: type) -> DataFrame:
    """``queries``, once for each other shard whose box holds a score that counts for them."""
    n, shards = queries.count(), boxes.count()
    blocks, pages = -(-n // BLOCK) or 1, -(-shards // PAGE) or 1
    every = lambda m: F.explode(F.sequence(F.lit(0), F.lit(m - 1)))
    asks = queries.withColumn("block", F.pmod(F.xxhash64("name", "asked"), F.lit(blocks))).withColumn("page", every(pages))
    held = boxes.select(
        "dimensions", F.col("shard").alias("other"), "low", "high", F.pmod(F.xxhash64("shard"), F.lit(pages)).alias("page"), every(blocks).alias("block")
    )

    def compare(asked: pa.Table, boxes: pa.Table) -> pa.Table:
        if not (asked.num_rows and boxes.num_rows):
            return asked.select(fields).slice(0, 0)
        query, low, high = (_rows(t[c].combine_chunks()).astype(kind) for t, c in ((asked, "vector"), (boxes, "low"), (boxes, "high")))
        bounds = np.maximum(query, 0) @ high.T + np.minimum(query, 0) @ low.T
        least = np.array([-np.inf if x is None else x for x in asked["least"].to_pylist()], kind)
        other = boxes["other"].to_numpy()
        i, j = np.nonzero((bounds >= least[:, None]) & (asked["shard"].to_numpy()[:, None] != other))
        return asked.select(fields).take(pa.array(i)).set_column(1, "shard", pa.array(other[j]))

    key, fields = ["dimensions", "block", "page"], ["dimensions", "shard", "name", "vector", "asked", "least"]
    return asks.groupBy(*key).cogroup(held.groupBy(*key)).applyInArrow(compare, queries.select(*fields).schema)


def nearest(vectors: DataFrame, every: int, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best vectors for every query.

    A query is a row whose id is divisible by ``every``; it is searched among all rows with
    another id and the same number of dimensions. Components are taken down to whole steps. Equal
    scores go by the smaller id. Rows without an id, without a vector, or with a component that is
    null or not finite take no part. Repeated rows are all found, but ask only once; different
    vectors under one id ask one by one. Scores that a long can't hold stop at its limits.
    """
    numbers = stored(
        vectors.where(complete(vector_col) & F.col(id_col).isNotNull() & (F.size(vector_col) > 0))
        .select(F.col(id_col).cast("long").alias("name"), in_steps(vector_col).alias("vector"))
        .withColumn("dimensions", F.size("vector"))
    )
    size = lambda v: F.abs(v.cast("double"))
    largest = numbers.agg(F.max(F.array_max(F.transform("vector", size)) ** 2 * F.col("dimensions"))).first()[0] or 0
    kind = np.float64 if largest < 2**53 else object  # inner products stay exact
    dealt = _dealt(numbers)
    nothing = F.lit(None).cast("long")
    queries = (
        dealt.where(F.col("name") % every == 0).dropDuplicates(["name", "vector"])
        .select("dimensions", "shard", "name", "vector", F.xxhash64("vector").alias("asked"), nothing.alias("least"))
    )
    # every shard is also asked for its box, by a row without a name
    boxes = dealt.groupBy("dimensions", "shard").agg(F.first("vector").alias("vector"))
    boxes = boxes.select("dimensions", "shard", nothing.alias("name"), "vector", nothing.alias("asked"), nothing.alias("least"))
    home = _search(dealt, queries.unionByName(boxes), k, kind)
    found = home.where("query IS NOT NULL").select("query", "asked", "vec_id", "score")
    least = found.groupBy("query", F.col("asked").alias("a")).agg(F.when(F.count("*") >= k, F.min("score")).alias("kth"))
    asks = queries.join(least, (F.col("name") == F.col("query")) & (F.col("asked") == F.col("a")), "left")
    asks = stored(asks.select("dimensions", "shard", "name", "vector", "asked", F.col("kth").alias("least")))
    away = _reach(asks, home.where("shard IS NOT NULL").select("dimensions", "shard", "low", "high"), kind)
    others = _search(dealt, away, k, kind).where("query IS NOT NULL").select("query", "asked", "vec_id", "score")
    order = Window.partitionBy("query", "asked").orderBy(F.desc("score"), "vec_id")
    return (
        found.unionByName(others).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        .select(F.col("query").alias("query_id"), "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners of every fiftieth embedding."""
    return nearest(table(spark, root, "embeddings"), every=50, k=5)
