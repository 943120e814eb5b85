"""From raw documents to token ids: clean, deduplicate, mix and encode a corpus.

Each stage takes the documents that the one before it kept and decides about all of them. Its
result is written to the shared folder and read again, so a lost executor repeats part of one
stage at most. All stages but the last return documents with their original columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkqa.llm import bpe, mixing, passages, quality, simhash
from linkqa.llm.support import table, tokenizer_file
from linkqa.session import stored


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that break a quality rule go."""
    return quality.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.keep_one(docs)


def drop_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages that an earlier document has are cut out."""
    return passages.cut_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents are repeated or left out until the sources have their target sizes."""
    return mixing.take_mix(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts become token ids."""
    return bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("shared passages", drop_shared_passages),
    ("source mixing", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents below ``sf_dir``: doc_id and ids of the finished corpus."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
