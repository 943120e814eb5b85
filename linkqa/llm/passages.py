"""Removal of passages that documents share, found by difference-cover anchors.

A passage of 50 words that starts in a document with a smaller id is removed. To find such
passages without hashing every position, positions are hashed only where their number modulo
31 lies in a difference cover: six residues whose differences give every residue. Two equal
runs of 50 words then have, within their first 31 words, positions at the same distance from
their starts that both are in the cover, whatever the offsets of the runs in their documents.
The 20 words from there on are the anchor, and lie in both runs.

1. Anchors whose hash occurs in more than one document are kept.
2. From these, the match is extended: every run of 50 words around a kept anchor is hashed
   whole, with 128 bits, and compared with the least document that has it.
3. The words under repeated runs are cut out.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.llm.support import table, unused, utf8
from linkqa.session import stored

#: Words in a passage.
LENGTH = 50
#: Every residue modulo the period is a difference of two members of the cover.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)
ANCHOR = LENGTH - PERIOD + 1
#: Slots of the document filter: its broadcast has at most so many rows.
SLOTS = 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def run_hashes(words: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each run of ``length`` word hashes, from hashes of runs of 1, 2, 4, ... words."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    factor = np.uint64(0x9E3779B97F4A7C15)
    out, at, size, runs = np.full(n, seed, np.uint64), 0, 1, _mixed(words + np.uint64(seed))
    while size <= length:
        if length & size:
            out = _mixed(out * factor + runs[at : at + n])
            at += size
        runs, size = _mixed(runs[:-size] * factor + runs[size:]), 2 * size
    return out


def word_hashes(text: bytes) -> np.ndarray:
    words = text.split()
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def anchor_places(words: int) -> np.ndarray:
    """Where anchors start in a document of so many words."""
    if words < LENGTH:
        return np.zeros(0, np.int64)
    places = (np.arange(0, words, PERIOD)[:, None] + np.array(COVER)).ravel()
    return places[places <= words - ANCHOR]


def runs_around(anchors: np.ndarray, words: int) -> np.ndarray:
    """The starts of all runs that hold one of the anchors within their first PERIOD words."""
    anchors = anchors[anchors <= words - ANCHOR]
    change = np.zeros(words + 2, np.int64)
    np.add.at(change, np.maximum(anchors - PERIOD + 1, 0), 1)
    np.add.at(change, anchors + 1, -1)
    return np.flatnonzero(np.cumsum(change[: max(0, words - LENGTH + 1)]))


def _hash_table(ids: list, places: list[np.ndarray], *hashes: list[np.ndarray]) -> pa.RecordBatch:
    columns = {"doc_id": pa.array(np.repeat(np.array(ids, np.int64), [len(p) for p in places]))}
    columns["place"] = pa.array(np.concatenate([*places, np.zeros(0, np.int64)]).astype(np.int32))
    for i, h in enumerate(hashes):
        columns[f"hash{i}"] = pa.array(np.concatenate([*h, np.zeros(0, np.uint64)]).view(np.int64))
    return pa.RecordBatch.from_pydict(columns)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        ids, places, hashes = [], [], []
        for doc_id, text in zip(b.column(0).to_pylist(), utf8(b.column(1))):
            words = word_hashes(text)
            at = anchor_places(len(words))
            if len(at):
                ids.append(doc_id)
                places.append(at)
                hashes.append(run_hashes(words, ANCHOR)[at])
        yield _hash_table(ids, places, hashes)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for doc_id, text, anchors in zip(b.column(0).to_pylist(), utf8(b.column(1)), b.column(2)):
            words = word_hashes(text)
            at = runs_around(anchors.values.to_numpy().astype(np.int64), len(words))
            yield _hash_table([doc_id], [at], *([run_hashes(words, LENGTH, seed)[at]] for seed in (1, 2)))


def find_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, str]:
    """``docs`` with one more column, whose name is returned too: the starts (word numbers from 0)
    of all runs of 50 words that also start in a document with a smaller id; null for none.

    Every row comes back. A null text has no words. A row without an id is neither compared nor
    marked. Rows that share an id are taken for versions of one document: they aren't compared
    with each other, and a run found in one is marked at the same place in all.
    """
    slot, found = unused(docs, "slot"), unused(docs, "repeats")
    of = F.pmod(F.xxhash64(F.col(id_col).cast("long")), F.lit(SLOTS))
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    anchors = texts.mapInArrow(_anchors, "doc_id long, place int, hash0 long")
    # stored, so that Spark can split a hash with very many rows in the join
    common = stored(
        anchors.groupBy("hash0").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("hash0")
    )
    marked = stored(anchors.join(common, "hash0").groupBy("doc_id").agg(F.collect_list("place").alias("places")))

    # at most SLOTS rows; it only spares the shuffle of texts that have no common anchor
    slots = F.broadcast(marked.select(F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)).alias(slot)).distinct())
    mixed = docs.withColumn(slot, of)
    some, none = mixed.join(slots, slot, "left_semi").drop(slot), mixed.join(slots, slot, "left_anti").drop(slot)

    around = stored(
        texts.join(slots, F.pmod(F.xxhash64("doc_id"), F.lit(SLOTS)) == slots[slot], "left_semi").join(marked, "doc_id")
    )
    runs = around.select("doc_id", "text", "places").mapInArrow(_runs, "doc_id long, place int, hash0 long, hash1 long")
    first = stored(
        runs.groupBy("hash0", "hash1").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        .where("first < last").drop("last")
    )
    repeats = (
        runs.join(first, ["hash0", "hash1"]).where("doc_id > first")
        .groupBy(F.col("doc_id").alias(slot)).agg(F.collect_set("place").alias(found))
    )
    some = some.join(repeats, some[id_col].cast("long") == repeats[slot], "left").drop(slot)
    return some.unionByName(none.withColumn(found, F.lit(None).cast("array<int>"))), found


def kept_words(words: int, repeats: np.ndarray) -> np.ndarray:
    """Which words no repeated run covers."""
    change = np.zeros(words + LENGTH + 1, np.int64)
    repeats = repeats[repeats < words]
    change[repeats] += 1
    change[repeats + LENGTH] -= 1
    return np.cumsum(change[:words]) == 0


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the words of repeated runs; other words keep the white space before them."""
    marked, found = find_repeats(docs, id_col, text_col)
    at, names = marked.columns.index(text_col), docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            texts = b.column(at).to_pylist()
            for i, repeats in enumerate(b.column(b.num_columns - 1)):
                if repeats.is_valid:
                    words = re.findall(rb"\s*\S+", texts[i].encode())
                    kept = kept_words(len(words), repeats.values.to_numpy())
                    texts[i] = b"".join(w for w, keep in zip(words, kept.tolist()) if keep).decode()
            columns = [*b.columns[:-1]]
            columns[at] = pa.array(texts, b.schema.field(at).type)
            yield pa.RecordBatch.from_arrays(columns, names=names)

    whole = marked.where(F.col(found).isNull()).drop(found)
    return whole.unionByName(marked.where(F.col(found).isNotNull()).mapInArrow(cut, docs.schema))


def document_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, those under repeated runs, and a digest of the words kept."""
    docs, found = find_repeats(table(spark, root, "documents").select("doc_id", "text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            totals, removed, digests = [], [], []
            for text, repeats in zip(utf8(b.column(1)), b.column(2)):
                words = text.split()
                totals.append(len(words))
                if repeats.is_valid:
                    kept = kept_words(len(words), repeats.values.to_numpy())
                    words = [w for w, keep in zip(words, kept.tolist()) if keep]
                removed.append(totals[-1] - len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(digests, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept_sha256"],
            )

    return docs.select("doc_id", "text", found).mapInArrow(
        digest, "doc_id long, n_words long, n_removed long, kept_sha256 string"
    )
