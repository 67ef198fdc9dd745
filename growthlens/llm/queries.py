"""The corpus operators applied to the tables of a catalog folder.

Each job takes ``(spark, folder)`` and reads ``<folder>/<table>.parquet`` whole.
Results that would repeat the corpus carry a digest of the text instead.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from growthlens.llm.bpe import decode, encode
from growthlens.llm.collocations import best, collocations
from growthlens.llm.exact import exact_groups
from growthlens.llm.lempel_ziv import remove_repeated_words
from growthlens.llm.manifest import digest, fold, manifest, siblings
from growthlens.llm.neighbours import nearest
from growthlens.llm.packing import pack
from growthlens.llm.pages import main_texts
from growthlens.llm.postings import contamination
from growthlens.llm.quality import held_out, score, train
from growthlens.llm.simhash import near_groups
from growthlens.llm.suffixes import remove_repeated_bytes


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def earlier_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words removed as part of a 13-word run of an earlier document, digest of the rest."""
    out = remove_repeated_words(_documents(spark, folder), window=13)
    return out.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def repeated_strings_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: bytes, bytes removed as part of a repeated 200-byte string, digest of the rest."""
    out = remove_repeated_bytes(_documents(spark, folder), length=200)
    return out.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the copy that stays of its group of equal texts (the largest doc_id) and the group's size."""
    out = exact_groups(_documents(spark, folder), keep="largest")
    return out.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("proof")).alias("text_sha256"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its SimHash over 4-word shingles and its group of texts within 4 bits of each other."""
    out = near_groups(_documents(spark, folder), shingle=4, max_bits=4)
    return out.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def _vocabulary(name: str, folder: str | None = None) -> bytes:
    """The content of a rank file in ``folder`` or else in the folder TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def tokenised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: token count, digest of its token ids and digest of the text decoded from them."""
    ranks = _vocabulary("byte_bpe_multi_50k.tiktoken")
    ids = encode(_documents(spark, folder), ranks).withColumn("ids_sha256", F.sha2("ids", 256))
    return decode(ids, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as pieces of training sequences of at most 1024 tokens and 16 texts, each piece with the checksum of its ids."""
    out = pack(_documents(spark, folder), _vocabulary("byte_bpe_50k.tiktoken"), capacity=1024, max_segments=16, end=0)
    return out.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: whether it was held out of training, its quality score and the class at a cut-off of 0.7."""
    docs = _documents(spark, folder)
    network = train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page and its length in characters."""
    return main_texts(spark.read.parquet(f"{folder}/pages.parquet")).withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every vector whose id is divisible by 50."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    out = nearest(vectors, vectors.filter("vec_id % 50 = 0"), k=5)
    return out.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def signed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its entry in the table's Merkle manifest, and whether a changed copy of it is noticed.

    The check lower-cases A to Z in the text of every document whose CRC-32 of the
    identifier is divisible by five; only documents that this leaves as they are verify.
    """
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    fields = lambda text: digest("doc_id", "source", "lang", "n_chars", text)
    touched = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = F.when(touched, fields(F.translate("text", capitals, capitals.lower()))).alias("found")
    out = manifest(_documents(spark, folder), fields("text"), "source", "doc_id", carry=["doc_id", found])
    out = out.withColumn("folded_root", fold(F.coalesce("found", "leaf"), "path"))
    return out.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings("path"), 256).alias("proof_sha256"), "folded_root",
                      (F.col("folded_root") == F.col("root")).alias("verified"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: words, words inside ten-word passages of benchmark items, and which items these come from."""
    out = contamination(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"), window=10)
    return out.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                      F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best collocations of each language with their counts and scores."""
    out = best(collocations(_documents(spark, folder), least=10, covered=50), 2000)
    return out.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
