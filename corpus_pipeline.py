"""From raw documents to encoded training text, in five stages.

Every stage works on all rows the one before it kept, and is written as Parquet
and read again, so a lost executor costs at most the stage in progress.

1. ``quality``: drop documents that a classifier, learned from the labels, rates as bad.
2. ``near_duplicates``: keep one document of each group of near copies.
3. ``passages``: remove passages that an earlier document already has.
4. ``mix``: repeat or thin out the sources to their target weights.
5. ``encode``: turn texts into token ids, with the text decoded from them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimsight.llm.byte_pairs import encode_texts, read_ranks, vocabulary_file
from claimsight.llm.mixing import mix_sources, take_copies, word_count
from claimsight.llm.near_duplicates import near_duplicate_groups
from claimsight.llm.passages import remove_repeated_passages
from claimsight.llm.quality_model import fit_on_labels, held_out, score_documents
from claimsight.session import checkpoint_root


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier rates 0.5 or better."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    scored = score_documents(docs, fit_on_labels(docs, labels, "quality"), score_col="_score")
    return scored.filter("_score >= 0.5").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; repeated rows count once."""
    copies = near_duplicate_groups(docs).filter("not kept").select("doc_id")
    known = docs.filter("doc_id is not null").join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return known.select(*docs.columns).unionByName(docs.filter("doc_id is null").distinct())


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages of 13 words and more that an earlier document has."""
    return remove_repeated_passages(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that every source has its share of the words."""
    return take_copies(mix_sources(docs, word_count(F.col("text")))).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids (four little-endian bytes each) and the text they decode to."""
    vocabulary = read_ranks(spark, vocabulary_file("byte_bpe_multi_50k.tiktoken"))
    return encode_texts(docs.select("doc_id", "lang", "source", "text"), vocabulary).select(
        "doc_id", "lang", "source", F.col("decoded").cast("string").alias("text"), "ids",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("passages", drop_repeated_passages),
    ("mix", mix_to_weights),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of ``data_dir``; returns the encoded corpus."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for number, (name, stage) in enumerate(STAGES, start=1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
