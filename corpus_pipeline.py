"""Prepare a document table for training a language model, in five stages.

Poor texts go, then exact copies, near copies and repeated passages; what is left is
packed into training sequences.  Each stage takes ``(spark, docs, folder)``; all but
the last return the columns they were given.  ``run`` writes each stage's result to
the folder in ``spark.checkpoint.dir`` and reads it again for the next one, so a lost
executor costs at most the stage that runs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm import exact, packing, quality, simhash, suffixes
from growthlens.session import checkpoint_root


def _others(docs: DataFrame) -> dict[str, str]:
    """A plain name for every column but ``doc_id`` and ``text``."""
    return {c: f"c{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}


def _packed(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns as one, so that no name can clash with a stage's own."""
    others = [docs[f"`{c}`"].alias(name) for c, name in _others(docs).items()]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("c"), *others).alias("others"))


def _unpacked(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that ``_packed`` made of it."""
    names = _others(docs)
    return rows.select(*[F.col("others")[names[c]].alias(c) if c in names else F.col(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier gives at least 0.7."""
    network = quality.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _unpacked(quality.score(_packed(docs), network).filter("score >= 0.7"), docs)


def _content(rows: DataFrame) -> Column:
    """A hash of a whole packed row that tells a null from an empty value."""
    others = [F.col("others")[f.name] for f in rows.schema["others"].dataType]
    return F.xxhash64("doc_id", "text", *others, *[F.isnull(c) for c in ("doc_id", "text", *others)])


def _drop_copies(docs: DataFrame, unnamed: int, copies: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents without those whose key ``copies`` returns; of fully equal rows one stays.

    Identifiers can repeat or be null, so rows are told apart by a key of identifier and
    content, which has the order of the identifiers.  unnamed: the place of a null in it.
    ``copies`` gets the key as ``doc_id``, and ``text``.
    """
    rows = _packed(docs)
    rows = rows.withColumn("row_key", F.struct(F.coalesce("doc_id", F.lit(unnamed)).alias("doc_id"), _content(rows).alias("content")))
    gone = copies(rows.select(F.col("row_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("row_key"))
    return _unpacked(rows.dropDuplicates(["row_key"]).join(gone, "row_key", "left_anti"), docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts, that with the largest doc_id; one without doc_id only if all are."""
    return _drop_copies(docs, -(1 << 63), lambda rows: exact.exact_groups(rows, keep="largest").filter("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, that with the smallest doc_id; one without doc_id only if all are."""
    return _drop_copies(docs, (1 << 63) - 1, lambda rows: simhash.near_groups(rows, shingle=4, max_bits=4).filter("doc_id <> component_id"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without the 200-byte strings that occur more than once; characters cut apart go too.

    A column ``n_chars`` is counted again.
    """
    names = _others(docs)
    rows = _packed(docs)
    rows = rows.select(_content(rows).alias("doc_id"), "text", F.col("doc_id").alias("given"), *[F.col("others")[c].alias(c) for c in names.values()])
    out = suffixes.remove_repeated_bytes(rows, length=200, carry=("given", *names.values()), text=True)
    own = {"doc_id": "given", "text": "kept", **names}
    out = out.select(*[F.col(own[c]).alias(c) for c in docs.columns])
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of training sequences of at most 1024 tokens and 16 texts."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        return packing.pack(docs, f.read(), capacity=1024, max_segments=16, end=0)


STAGES = [
    ("quality", keep_good_texts),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``<folder>/documents.parquet``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    target = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{i}")
        docs = spark.read.parquet(f"{target}/{i}")
    return docs
