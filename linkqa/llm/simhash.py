"""Near-duplicate documents by SimHash: an exact search for close fingerprints.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes of its
word shingles. Two documents are linked if their fingerprints differ in few bits, and linked
documents form groups, transitively.

All distinct fingerprints are compared. They are dealt into strips; a task takes a pair of
strips, orders each by the number of bits set in every quarter of a fingerprint and cuts it
into tiles. Fingerprints differ in at least as many bits as their bit counts do, so a pair of
tiles whose counts are further apart than the radius is skipped; the others are compared with
exclusive-or and a bit count. A task returns a spanning forest of the links it found, never
the pairs themselves, so a dense group costs no more rows than it has members.

The comparisons grow with the square of the number of distinct fingerprints: the price of an
exact search at any radius.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.llm.support import table, unused, utf8
from linkqa.operators.graph import connected_components
from linkqa.session import stored

SHINGLE_WORDS = 4
MOST_BITS = 4
#: Distinct fingerprints in a strip, and in a tile of it.
STRIP, TILE = 65_536, 256


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text, A-Z taken as a-z; 0 without a word."""
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts, ends = (ends - sizes)[:n], ends[-n:]
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 65_536):
        spans = zip(starts[at : at + 65_536].tolist(), ends[at : at + 65_536].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[s:e], 42) for s, e in spans], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """doc_id and fingerprint (a long that holds the 64 bits) of every row; a null text has no word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            found = pa.array([fingerprint(t, shingle_words) for t in utf8(b.column(1))], pa.int64())
            yield pa.RecordBatch.from_arrays([b.column(0), found], names=["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, fingerprint long")


def _root(parent: np.ndarray, node: np.ndarray) -> np.ndarray:
    while True:
        above = parent[node]
        if np.array_equal(above, node):
            return node
        node = above


def _link(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Bring each a[i] and b[i] into one tree, whose root is its least node."""
    while True:
        a, b = _root(parent, a), _root(parent, b)
        apart = a != b
        if not apart.any():
            return
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(parent, b, a)


class _Tiles:
    """A strip in the order of its bit counts, with the range of the counts in each tile."""

    def __init__(self, prints: np.ndarray, nodes: np.ndarray):
        counts = np.bitwise_count(prints.view(np.uint16)).reshape(-1, 4).astype(np.int16)
        order = np.lexsort(counts.T)
        self.prints, self.nodes, counts = prints[order], nodes[order], counts[order]
        cuts = np.arange(0, len(prints), TILE)
        self.least, self.most = np.minimum.reduceat(counts, cuts), np.maximum.reduceat(counts, cuts)

    def close_to(self, other: _Tiles, radius: int) -> Iterator[tuple[slice, slice]]:
        gap = np.maximum(self.least[:, None] - other.most[None], other.least[None] - self.most[:, None])
        for i, j in zip(*np.nonzero(np.maximum(gap, 0).sum(axis=2) <= radius)):
            if self is not other or i <= j:
                yield slice(i * TILE, (i + 1) * TILE), slice(j * TILE, (j + 1) * TILE)


def close_prints(prints: np.ndarray, nodes: np.ndarray, side: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest (node, root) of the links between side 0 and side 1, or within side 0
    if there is no side 1."""
    names, nodes = np.unique(nodes, return_inverse=True)
    parent = np.arange(len(names))
    a = _Tiles(prints[side == 0], nodes[side == 0])
    b = _Tiles(prints[side == 1], nodes[side == 1]) if side.any() else a
    for s, t in a.close_to(b, radius):
        i, j = np.nonzero(np.bitwise_count(a.prints[s, None] ^ b.prints[None, t]) <= radius)
        _link(parent, a.nodes[s][i], b.nodes[t][j])
    roots = _root(parent, np.arange(len(names)))
    linked = roots != np.arange(len(names))
    return names[linked], names[roots[linked]]


def near_duplicates(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Add component_id, the least doc_id that can be reached over links, to doc_id and fingerprint.

    ``prints`` should be stored, for it is read several times. Every row comes back. Rows with
    the same id count as one document; a row without an id has its fingerprint's component_id,
    which is null if no document with an id has that fingerprint.
    """
    own = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))).where("node is not null")
    strips = -(-own.count() // STRIP)
    strip = F.pmod(F.xxhash64("fingerprint"), F.lit(max(1, strips)))
    # a strip goes to its pairs with all strips; in the pair (a, b), a <= b, it is side 0 as a
    cells = (
        own.withColumn("strip", strip)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(max(0, strips - 1)))))
        .select(
            F.least("strip", "other").alias("a"), F.greatest("strip", "other").alias("b"),
            (F.col("strip") > F.col("other")).cast("int").alias("side"), "fingerprint", "node",
        )
    )

    def compare(cell: pa.Table) -> pa.Table:
        prints, nodes, side = (cell.column(n).to_numpy() for n in ("fingerprint", "node", "side"))
        node, root = close_prints(prints.view(np.uint64), nodes, side, most_bits)
        return pa.table({"node": node, "root": root})

    links = cells.groupBy("a", "b").applyInArrow(compare, "node long, root long")
    groups = connected_components(links, "node", "root")
    named = stored(
        own.join(groups, "node", "left").select("fingerprint", F.coalesce("component", "node").alias("component_id"))
    )
    return prints.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint (16 hexadecimal digits) and group of near-duplicates."""
    found = near_duplicates(stored(fingerprints(table(spark, root, "documents"))))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the least of their group of near-duplicates, unchanged.

    Of rows that share an id, one stays. Rows without an id all stay: no group can name them.
    """
    first = unused(docs, "first")
    groups = near_duplicates(stored(fingerprints(docs, id_col=id_col, text_col=text_col)))
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias(first)).distinct()
    named = docs.join(firsts, F.col(id_col).cast("long") == F.col(first), "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.where(F.col(id_col).isNull()))
