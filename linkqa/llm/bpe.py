"""Byte-pair encoding and decoding of a corpus through a table of its distinct words.

Encoding a word costs far more than finding it, and most words of a corpus occur many times.
So texts are cut into words, each distinct word is encoded once, and its ids are put back at
every place where it stands:

1. A task lists the distinct words of a block of documents and writes each text as places in
   that list.
2. Equal words of all blocks meet in one task, which encodes them once.
3. The ids return to their blocks, where the places are replaced by them.

A block is what Spark hands to Python at once, so no step holds more than one block, or the
words of one partition. Decoding looks up the piece of every id in the vocabulary.

A word here is a run of white space with the run of other characters behind it: byte-level
tokenizers start a new token at the latest where white space begins.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.llm.support import table, tokenizer_file

#: The white space of Unicode, as the tokenizers library has it.
SPACE = "".join(
    map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000])
)
WORD = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
#: Stands between words in a list of them; no UTF-8 text has this byte.
BETWEEN = b"\xff"

_PARTS = "part long, block long, bucket int, doc_ids array<long>, sizes binary, places binary, words binary"


def _packed(values: np.ndarray) -> bytes:
    """Small numbers, compressed: first all lowest bytes, then all second bytes, and so on."""
    return zstandard.compress(np.ascontiguousarray(values, "<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), 3)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _row(part: int, block: int, bucket: int, doc_ids: list | None, sizes: bytes | None, places: bytes | None, words: bytes) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.binary(), pa.binary(), pa.binary())
    names = ("part", "block", "bucket", "doc_ids", "sizes", "places", "words")
    values = (part, block, bucket, doc_ids, sizes, places, words)
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names=names)


def _gathered(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with the given starts and sizes, in a row."""
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    return flat[np.repeat(starts - (ends - sizes), sizes) + np.arange(total)]


@lru_cache(maxsize=1)
def _tokenizer(tokenizer_json: str):
    """The tokenizer, which a Python worker keeps from task to task. It uses one thread, as a task does."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


#: Tokens that are put together before they are passed on.
PASSED_ON = 1_000_000

#: Makes result rows from document ids and the token ids of each.
Finish = Callable[[list, list[np.ndarray]], pa.RecordBatch]


def _as_arrays(doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
    values = pa.array(np.concatenate([*ids, np.zeros(0, "<u4")]).view(np.int32))
    return pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.ListArray.from_arrays(offsets, values)})


def encode(
    docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text",
    finish: Finish = _as_arrays, schema: str = "doc_id long, ids array<int>",
) -> DataFrame:
    """doc_id and ids (array<int>) of every row, as the library encodes the whole text without
    special tokens of its own. A null text is empty and gives an empty array; rows with equal or
    missing ids are encoded like others. ``finish`` and ``schema`` make other results of the ids
    where they arise.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, b in enumerate(batches):
            block = (TaskContext.get().partitionId() << 32) + number
            listed: dict[str, int] = defaultdict(count().__next__)
            places, sizes = array("I"), []
            for text in b.column(1):
                words = WORD.findall(text.as_py() or "")
                places.extend(map(listed.__getitem__, words))
                sizes.append(len(words))
            words = list(listed)
            del listed
            # the most frequent words get the smallest numbers; words that stand once follow in the
            # order of the text, so their places all have one number, which compresses better
            places = np.frombuffer(places, np.uint32)
            parts = range(0, len(places), PASSED_ON)
            often = sum((np.bincount(places[i : i + PASSED_ON], minlength=len(words)) for i in parts), np.zeros(len(words), np.int64))
            by_count, once = np.argsort(-often, kind="stable"), int((often > 1).sum())
            number = np.empty(len(words), np.uint32)
            number[by_count] = np.minimum(np.arange(len(words)), once)
            places = number[places]
            words = [words[i].encode() for i in by_count.tolist()]
            bucket = np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % buckets
            order = np.argsort(bucket, kind="stable")
            cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
            for s, e in zip(cuts, cuts[1:]):
                own = BETWEEN.join([words[i] for i in order[s:e].tolist()])
                n = int(bucket[order[s]])
                yield _row(n, block, n, None, None, None, zstandard.compress(own, 3))
            yield _row(block, block, -1, b.column(0).to_pylist(), _packed(np.array([once, *sizes])), _packed(places), _packed(bucket))

    def encode_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(tokenizer_json)
        known: dict[bytes, array] = {}
        for row in (b.slice(i, 1) for b in batches for i in range(b.num_rows)):
            if row["bucket"][0].as_py() < 0:
                yield row
                continue
            r = row.to_pylist()[0]
            words = zstandard.decompress(r["words"]).split(BETWEEN)
            new = [w for w in words if w not in known]
            for i in range(0, len(new), 1000):
                some = new[i : i + 1000]
                found = tokenizer.encode_batch_fast([w.decode() for w in some], add_special_tokens=False)
                known.update((w, array("I", e.ids)) for w, e in zip(some, found))
            ids = array("I")
            for w in words:
                ids.extend(known[w])
            sizes = np.fromiter((len(known[w]) for w in words), np.uint32, len(words))
            yield _row(r["part"], r["block"], r["bucket"], None, _packed(sizes), None, _packed(np.array(ids)))

    def put_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {r["bucket"]: r for b in batches for r in b.to_pylist()}
        texts = rows.pop(-1)
        bucket = _unpacked(texts["words"])
        size, start, flat, held = np.zeros(len(bucket), np.int64), np.zeros(len(bucket), np.int64), [], 0
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
        for n, r in rows.items():
            own, sizes = order[cuts[n] : cuts[n + 1]], _unpacked(r["sizes"]).astype(np.int64)
            flat.append(_unpacked(r["words"]))
            size[own], start[own] = sizes, held + np.cumsum(sizes) - sizes
            held += len(flat[-1])
        ids = np.concatenate([*flat, np.zeros(0, "<u4")])
        once, *words = _unpacked(texts["sizes"]).tolist()
        places = _unpacked(texts["places"])
        alone = places == once
        places[alone] = once + np.arange(alone.sum(), dtype=np.uint32)

        at, names, found, tokens = 0, [], [], 0
        for doc_id, n in zip(texts["doc_ids"], words):
            own = places[at : at + n]
            names.append(doc_id)
            found.append(_gathered(ids, start[own], size[own]))
            at, tokens = at + n, tokens + len(found[-1])
            if tokens >= PASSED_ON:
                yield finish(names, found)
                names, found, tokens = [], [], 0
        yield finish(names, found)

    parts = docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(split, _PARTS)
    return (
        parts.repartition("part").mapInArrow(encode_words, _PARTS)
        .groupBy("block").applyInArrow(put_back, schema)
    )


def pieces(tokenizer_json: str) -> list[bytes]:
    """The bytes that each id of a byte-level tokenizer stands for; none for an unused id."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    # vocabularies write a printable byte as its own letter and the others, in order, from U+0100 on
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}
    names = {i: t for t, i in tokenizer.get_vocab(with_added_tokens=True).items()}
    return [
        bytes(byte[x] for x in name) if all(x in byte for x in name) else name.encode()
        for name in (names.get(i, "") for i in range(max(names, default=-1) + 1))
    ]


def decoded(ids: np.ndarray, table: np.ndarray) -> bytes:
    """UTF-8 of the text; bytes that are no UTF-8 become U+FFFD, as in the library."""
    known = ids[(ids >= 0) & (ids < len(table))]
    return b"".join(table[known].tolist()).decode("utf-8", "replace").encode()


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """doc_id and text for doc_id and ids, by a join of ids with pieces on the map side: the
    vocabulary, whose size is fixed, goes to every task. Ids that it doesn't have give no text."""
    vocabulary = pieces(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(vocabulary, object)
        for b in batches:
            texts = [None if not x.is_valid else decoded(x.values.to_numpy(), table).decode() for x in b.column(1)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def document_round_trip(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of its ids and of the text that they give."""
    tokenizer = tokenizer_file("byte_bpe_50k.json", tokenizers)
    vocabulary = pieces(tokenizer)

    def digests(doc_ids: list, ids: list[np.ndarray]) -> pa.RecordBatch:
        table = np.array(vocabulary, object)
        columns = {
            "doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
            "ids_sha256": pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
            "decoded_sha256": pa.array([hashlib.sha256(decoded(x, table)).hexdigest() for x in ids], pa.string()),
        }
        return pa.RecordBatch.from_pydict(columns)

    return encode(
        table(spark, root, "documents"), tokenizer, finish=digests,
        schema="doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string",
    )
