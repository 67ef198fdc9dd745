"""Phrase and proximity search over a positional inverted index, for finding test passages in training text.

A posting is a word with its document and position; each shard of the documents keeps
its own postings, in the order of the words.  A phrase is looked up from its rarest word:
the postings of that word, less the word's offset in the phrase, are where the phrase
could start.  The lists of the next rarest words are intersected with these starts, then
those of all others, so frequent words are only listed where the rare ones agree.

Everything is DataFrame code.  Joins key on (word, document, position) or on the rarest
word of a phrase; nothing is broadcast unless Spark finds it small enough.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from growthlens.session import checkpoint_root

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column | str) -> Column:
    """The words of a text: runs of digits, letters and characters outside ASCII, with A to Z lower-cased; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, CAPITALS.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


class Index:
    """Positional postings of the documents, for looking up ``phrases`` (``phrase`` and ``words``, an array of strings).

    docs: ``doc_id`` (any type with an order) and ``text``.  ``counts`` holds how often each
    word of a phrase occurs in all documents; ``plan`` the phrases whose words all occur,
    with their words from the rarest on; ``postings`` the places of each phrase's ``RARE``
    rarest words.  The places of its other words are only listed for documents where these
    agree.  ``ends`` has one row per document row: ``doc``, which tells documents apart by
    identifier and text, and ``n_words``.
    """

    RARE = 3

    def __init__(self, docs: DataFrame, phrases: DataFrame):
        self.spark = docs.sparkSession
        self.folder = f"{checkpoint_root(self.spark)}/postings-{uuid.uuid4().hex}"
        self.docs = docs.select(F.struct("doc_id", F.xxhash64("text").alias("content")).alias("doc"), "text")
        used = self._keep("vocabulary", phrases.select(F.explode("words").alias("word")).distinct())
        tokens = docs.select(F.explode(words("text")).alias("word"))
        self.counts = self._keep("counts", tokens.join(used, "word", "left_semi").groupBy("word").count())
        self.plan = self._keep("plan", self._rarest_first(phrases))
        rare = self.plan.select(F.explode(F.slice("terms", 1, self.RARE)).alias("term")).select("term.word")
        # The empty word closes each document, so its posting tells the document's length.
        rare = self._keep("rare", rare.union(self.spark.range(1).select(F.lit(""))).distinct())
        self.postings = self._keep("postings", self._posted(self.docs, rare))
        self.ends = self.postings.filter("word = ''").select("doc", F.col("at").cast("long").alias("n_words"))

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        """Write a table of the index and read it again, which also tells Spark its size."""
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _posted(self, docs: DataFrame, wanted: DataFrame) -> DataFrame:
        """The postings of the wanted words, each shard's in the order of the words."""
        tokens = docs.select("doc", F.posexplode(F.array_append(words("text"), F.lit(""))).alias("at", "word"))
        return tokens.join(wanted, "word", "left_semi").sortWithinPartitions("word")

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """``phrase`` and ``terms``: its words with their offsets, rarest first; only phrases all of whose words occur."""
        terms = phrases.select("phrase", F.size("words").alias("n"), F.posexplode("words").alias("offset", "word")).join(self.counts, "word")
        return (terms.groupBy("phrase", "n").agg(F.array_sort(F.collect_list(F.struct("count", "offset", "word"))).alias("terms"))
                .filter(F.size("terms") == F.col("n")).drop("n"))

    def _starts(self, offset: Column) -> DataFrame:
        """The postings of each phrase's rarest word, less an offset: ``phrase``, ``doc`` and ``start``."""
        first = self.plan.select("phrase", F.col("terms")[0]["word"].alias("word"), offset.alias("offset"))
        return self.postings.join(first, "word").select("phrase", "doc", (F.col("at") - F.col("offset")).alias("start")).filter("start >= 0").distinct()

    def _intersect(self, starts: DataFrame, terms: Column, postings: DataFrame) -> DataFrame:
        """The starts at which the postings of all these words of the phrase agree."""
        asked = (starts.join(self.plan.select("phrase", terms.alias("terms")), "phrase")
                 .select("phrase", "doc", "start", F.size("terms").alias("n"), F.explode("terms").alias("term"))
                 .select("phrase", "doc", "start", "n", "term.word", (F.col("start") + F.col("term.offset")).alias("at")))
        return (asked.join(postings, ["word", "doc", "at"], "left_semi").groupBy("phrase", "doc", "start", "n").count()
                .filter("count = n").select("phrase", "doc", "start"))

    def exact(self) -> DataFrame:
        """Every occurrence of each phrase: ``phrase``, ``doc`` and ``start``, a position among the document's words."""
        run = uuid.uuid4().hex
        rare, rest = F.slice("terms", 1, self.RARE), F.slice("terms", self.RARE + 1, 1 << 30)
        starts = self._keep(f"rare-{run}", self._intersect(self._starts(F.col("terms")[0]["offset"]), rare, self.postings))
        short = self.plan.filter(F.size("terms") <= self.RARE).select("phrase")
        open_ = starts.join(short, "phrase", "left_anti")
        others = self._keep(f"others-{run}", self.plan.select(F.explode(rest).alias("term")).select("term.word").distinct())
        hosts = self._keep(f"hosts-{run}", open_.select("doc").distinct())
        postings = self._keep(f"postings-{run}", self._posted(self.docs.join(hosts, "doc", "left_semi"), others))
        return self._keep(f"found-{run}", self._intersect(open_, rest, postings).union(starts.join(short, "phrase", "left_semi")))

    def near(self, span: int) -> DataFrame:
        """Where a phrase's rarest word has all its other words, in any order, at most ``span`` words away: ``phrase``, ``doc``, ``at``."""
        others = F.array_distinct(F.transform("terms", lambda t: t["word"]))
        centres = self._starts(F.lit(0))
        near = self.docs.join(centres.select("doc").distinct(), "doc", "left_semi")
        postings = self._posted(near, self.plan.select(F.explode(others).alias("word")).distinct())
        block = F.floor(F.col("start") / span)
        asked = (centres.join(self.plan.select("phrase", others.alias("others")), "phrase")
                 .select("phrase", "doc", "start", F.size("others").alias("n"), F.explode("others").alias("word"),
                         F.array(block - 1, block, block + 1).alias("blocks")).withColumn("block", F.explode("blocks")))
        lists = postings.withColumn("block", F.floor(F.col("at") / span))
        return (asked.join(lists, ["word", "doc", "block"]).filter(F.abs(F.col("at") - F.col("start")) <= span)
                .select("phrase", "doc", "start", "n", "word").distinct().groupBy("phrase", "doc", "start", "n").count()
                .filter("count = n").select("phrase", "doc", F.col("start").alias("at")))


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """Per row of ``docs``, what it shares with the test items: ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids``.

    docs: ``doc_id``, ``text``; items: ``item_id``, ``text``.  A word is hit if it lies in an
    occurrence of ``window`` consecutive words of an item, or of a whole shorter item.
    item_ids: identifiers of the items found, as strings in their order, each once; an item
    without identifier hits words but is not listed.  Null and empty texts have no words.
    Every row keeps its own result, also if rows or identifiers repeat.
    """
    parts = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1))), lambda i: F.slice("words", i, window))
    taken = (items.select(F.col("item_id").cast("string").alias("item_id"), words("text").alias("words")).filter(F.size("words") > 0)
             .select("item_id", F.explode(parts).alias("words")).withColumn("phrase", F.concat_ws(" ", "words")))
    phrases = taken.select("phrase", "words").distinct()
    index = Index(docs, phrases)
    found = index.exact()
    inside = F.sequence("start", F.col("start") + F.size(F.split("phrase", " ")) - 1)
    hits = found.select("doc", F.explode(inside).alias("at")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    seen = found.select("doc", "phrase").distinct().join(taken.select("phrase", "item_id").distinct(), "phrase").select("doc", "item_id")
    listed = seen.distinct().groupBy("doc").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))
    return (index.ends.join(hits.join(listed, "doc"), "doc", "left")
            .select("doc.doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")))
