"""Token files with random access: directly addressable codes.

An id is cut into chunks of eight bits. Level 0 holds the lowest chunk of every
id, level 1 the second chunk of those ids that need one, and so on. A bitmap on
each level marks the ids that continue, and a rank directory counts the marks
before every 512th bit. Token ``i`` is then found with one look-up a level and
no decoding of what stands before it (Brisaboa, Ladra, Navarro: "DACs: Bringing
direct access to variable-length codes", 2013).

Layout of a file, all numbers little-endian:

    8 bytes   magic ``TOKDAC01``
    3 x u64   documents, tokens, levels
    i64 each  document ids, ascending
    u64 each  first token of each document, and the number of tokens
    per level: u64 chunks; the chunks, padded to 8 bytes; and, but for the last
              level, u64 rank directory entries (u64 each), then the bitmap (bit
              ``i % 8`` of byte ``i // 8``), padded to 8 bytes
    1 byte    line feed, which ends the file
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkqa.llm.support import table, tokenizer_file
from linkqa.operators.running import running_totals
from linkqa.session import fresh_path, stored

MAGIC = b"TOKDAC01"
RANK_BITS = 512


def _padded(data: bytes) -> bytes:
    return data + bytes(-len(data) % 8)


def pack(doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """The content of a file for documents of the given lengths whose token ids stand in a row."""
    levels, rest = [], np.ascontiguousarray(ids, "<u4")
    while True:
        more = rest > 0xFF
        last = not more.any()
        chunks = rest.astype(np.uint8)
        part = [np.uint64(len(chunks)).tobytes(), _padded(chunks.tobytes())]
        if not last:
            marks = np.add.reduceat(more, np.arange(0, len(more), RANK_BITS), dtype=np.uint64)
            rank = np.cumsum(marks, dtype="<u8") - marks
            part += [np.uint64(len(rank)).tobytes(), rank.tobytes(), _padded(np.packbits(more, bitorder="little").tobytes())]
        levels.append(b"".join(part))
        if last:
            break
        rest = rest[more] >> 8
    starts = np.concatenate([[0], np.cumsum(lengths)]).astype("<u8")
    head = np.array([len(doc_ids), len(ids), len(levels)], "<u8")
    return b"".join([MAGIC, head.tobytes(), np.asarray(doc_ids, "<i8").tobytes(), starts.tobytes(), *levels, b"\n"])


class TokenFile:
    """Reads a token file from bytes or a memory map."""

    def __init__(self, data):
        if bytes(data[:8]) != MAGIC:
            raise ValueError("not a token file")
        self._data, self._at = data, 8
        docs, self.tokens, levels = (int(x) for x in self._take("<u8", 3))
        self.doc_ids = self._take("<i8", docs)
        self.starts = self._take("<u8", docs + 1).astype(np.int64)
        self._levels = []
        for level in range(levels):
            chunks = self._take("u1", int(self._take("<u8", 1)[0]))
            rank = bits = None
            if level < levels - 1:
                rank = self._take("<u8", int(self._take("<u8", 1)[0]))
                bits = self._take("u1", -(-len(chunks) // 8))
            self._levels.append((chunks, rank, bits))

    def _take(self, kind: str, n: int) -> np.ndarray:
        out = np.frombuffer(self._data, kind, n, self._at)
        self._at += -(-out.nbytes // 8) * 8
        return out

    def __getitem__(self, i: int) -> int:
        """Token ``i`` of the file."""
        if not 0 <= i < self.tokens:
            raise IndexError(i)
        value = shift = 0
        for chunks, rank, bits in self._levels:
            value |= int(chunks[i]) << shift
            if bits is None or not bits[i >> 3] >> (i & 7) & 1:
                break
            first = i // RANK_BITS * RANK_BITS
            before = np.unpackbits(bits[first >> 3 : (i >> 3) + 1], bitorder="little")[: i - first]
            i, shift = int(rank[i // RANK_BITS]) + int(before.sum()), shift + 8
        return value

    def all(self) -> np.ndarray:
        """Every token id of the file in order."""
        out = np.zeros(self.tokens, "<u4")
        at = None
        for level, (chunks, _, bits) in enumerate(self._levels):
            if at is None:
                out[:] = chunks
            else:
                out[at] |= chunks.astype("<u4") << np.uint32(8 * level)
            if bits is not None:
                more = np.flatnonzero(np.unpackbits(bits, count=len(chunks), bitorder="little"))
                at = more if at is None else at[more]
        return out


class WordIds(dict):
    """Token ids of texts under a tokenizer that drops white space.

    No token of such a tokenizer depends on what stands beyond the white space around its
    word, so the library encodes each distinct word once while it stays in the cache. The
    cache is emptied when it is full; that changes the speed only.
    """

    #: Python cuts at these characters, the tokenizer doesn't; such texts are encoded as they are.
    UNUSUAL = "\x1c\x1d\x1e\x1f"
    #: Words of these characters need no composition of accents.
    LATIN = re.compile("[!-~\xa1-\u012f\u0131-\u017f]+")

    def __init__(self, tokenizer_json: str, most_words: int = 1_000_000):
        from tokenizers import Tokenizer, pre_tokenizers

        t = self._tokenizer = Tokenizer.from_str(tokenizer_json)
        t.no_truncation()
        t.no_padding()
        self._added = [x.content for x in t.get_added_tokens_decoder().values()]
        self._most = most_words
        # the library's own steps cost more than its model; Latin words take them in Python
        self._pieces = regex.compile(json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bytes = {c: as_bytes.pre_tokenize_str(chr(c))[0][0] for c in range(0xA1, 0x180)}

    def _whole(self, text: str) -> bytes:
        return array("I", self._tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        self[word] = ids = self._word(word)
        return ids

    def _word(self, word: str) -> bytes:
        if not self.LATIN.fullmatch(word):
            return self._whole(word)
        tokenize, table = self._tokenizer.model.tokenize, self._bytes
        return array(
            "I", [t.id for piece in self._pieces.findall(word.lower()) for t in tokenize(piece.translate(table))]
        ).tobytes()

    def __call__(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if any(x in text for x in self._added) or any(x in text for x in self.UNUSUAL):
            return self._whole(text)
        if len(self) > self._most:
            self.clear()
        return b"".join(map(self.__getitem__, text.split()))


def write_token_files(
    docs: DataFrame, path: str, tokenizer_json: str, end_id: int | None = None,
    id_col: str = "doc_id", text_col: str = "text", tokens_per_file: int = 4_000_000,
) -> None:
    """Encode whole texts and write them as token files below ``path``.

    Files hold ranges of ascending document ids. ``end_id`` is
    appended to each document. A null text is empty; rows without an id have no place in the
    order and are refused with an error. A repeated id gives one entry for each row. An empty
    table gives no token file.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordIds(tokenizer_json)
        end = b"" if end_id is None else array("I", [end_id]).tobytes()
        names, parts, held = [], [], 0

        def file() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            content = pack(np.array(names, "<i8"), np.array([len(p) // 4 for p in parts]), ids)
            return pa.RecordBatch.from_arrays([pa.array([content], pa.binary())], names=["content"])

        for b in batches:
            for name, text in zip(b.column(0), b.column(1)):
                ids = encoder(text.as_py() or "") + end
                if parts and held + len(ids) > 4 * tokens_per_file:
                    yield file()
                    names, parts, held = [], [], 0
                names.append(name.as_py())
                parts.append(ids)
                held += len(ids)
        if parts:
            yield file()

    identified = F.when(F.col(id_col).isNull(), F.raise_error(F.lit("a document has no id"))).otherwise(F.col(id_col))
    ordered = (
        docs.select(identified.cast("long").alias("doc_id"), F.col(text_col).alias("text"))
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    )
    # Spark's text writer puts the bytes of a string into a file as they are, whatever the store
    files = ordered.mapInArrow(encode, "content binary").select(F.col("content").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents in token files: doc_id, start (tokens of all documents before it),
    n_tokens and ids_crc32 (of the ids as little-endian unsigned 32-bit integers)."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for name, content in zip(b.column(0), b.column(1)):
                if not len(content.as_buffer()):
                    continue
                f = TokenFile(content.as_buffer())
                ids = f.all()
                ends = f.starts[1:]
                crc = [zlib.crc32(ids[s:e]) for s, e in zip(f.starts, ends)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([os.path.basename(name.as_py())] * len(crc)), pa.array(f.doc_ids),
                        pa.array(f.starts[:-1]), pa.array(ends - f.starts[:-1]), pa.array(crc, pa.int64()),
                    ],
                    names=["file", "doc_id", "within", "n_tokens", "ids_crc32"],
                )

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    docs = files.mapInArrow(read, "file string, doc_id long, within long, n_tokens long, ids_crc32 long")
    docs = stored(docs)
    sizes = docs.groupBy("file").agg(F.min("doc_id").alias("least"), F.sum("n_tokens").alias("tokens"))
    starts = running_totals(sizes, ["least", "file"], "tokens").select("file", F.col("before").alias("first"))
    return docs.join(starts, "file").select(
        "doc_id", (F.col("first") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_token_files(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write all documents as token files, each ended by id 2, and describe what the files hold."""
    path = fresh_path(spark, "token-files")
    write_token_files(table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizers), end_id=2)
    return read_token_files(spark, path)
