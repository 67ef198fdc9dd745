"""Mining of collocations: phrases whose words occur together more often than apart.

Phrases are counted level by level, first words, then pairs, then triples.  Each shard
of the texts sorts its phrases and builds a weighted acyclic automaton of their counts
per prefix range; the automata of a range are united and their weights summed, and
phrases below the least count go.  A phrase cannot be more frequent than its parts, so
the next level only counts phrases whose parts may be frequent: a bit table of fixed
size tells that, and lets some others pass, which the sums then remove.

Ranges follow a phrase's words but the last.  A prefix that alone would fill a range
(there are fewer of these than ranges) is cut further by the last word.  The number of
ranges grows with the corpus, so a range stays at about two million phrases.
"""

from __future__ import annotations

import hashlib
import uuid
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from growthlens.llm.arrays import BASE, mixed, text_bytes, word_units
from growthlens.llm.transducers import Transducer, summed
from growthlens.session import checkpoint_root, ship_package

BITS = 25
PER_RANGE = 1 << 21
PER_MILLION = 1_000_000
_STOPS = np.isin(np.arange(256), [*b".,;:!?", 10, 11, 12, 13])
_PLAIN = np.where(_STOPS | (np.arange(256) == 9), 32, np.arange(256)).astype(np.uint8)
_PLAIN[65:91] += 32


def _chunks(batches, size: int = 1 << 23):
    """Texts in chunks that end where a phrase cannot go on: each word's label, its piece, and ways to its text and language.

    A label is a 64-bit hash of the language and the word, with A to Z lower-cased.
    """
    for batch in batches:
        data, at = text_bytes(batch["text"])
        langs = batch["lang"].fill_null("und").dictionary_encode()
        salts = np.array([int.from_bytes(hashlib.sha256(x.encode()).digest()[:8]) for x in langs.dictionary.to_pylist()], np.uint64)
        codes, names = langs.indices.to_numpy(), langs.dictionary.to_pylist()
        ends, i = np.union1d(np.flatnonzero(_STOPS[data]) + 1, at), 0
        while i < len(data):
            j = int(ends[max(np.searchsorted(ends, i + size, "right") - 1, np.searchsorted(ends, i, "right"))])
            a, b = np.searchsorted(at, i, "right") - 1, np.searchsorted(at, j)
            edges = np.clip(at[a:b + 1] - i, 0, j - i)
            text = _PLAIN[data[i:j]]
            words, first = word_units(text, edges)
            inside, edge = text != 32, np.zeros(j - i + 1, bool)
            edge[edges] = True
            start = np.flatnonzero(inside & (np.append(True, ~inside[:-1]) | edge[:-1]))
            row = np.repeat(np.arange(a, b), np.diff(first))
            piece = np.cumsum(_STOPS[data[i:j]], dtype=np.int32)[start] + row if len(start) else row
            yield mixed(words + salts[codes[row]]), piece, start, text, edges, codes[row], names
            i = j


def _counted_words(batches):
    """Every distinct word of each chunk: ``label``, ``lang``, ``word`` and ``n``."""
    for labels, _, start, text, edges, codes, names in _chunks(batches):
        label, at, n = np.unique(labels, return_index=True, return_counts=True)
        gaps = np.union1d(np.flatnonzero(text == 32), edges)
        begin = start[at]
        end = gaps[np.searchsorted(gaps, begin, "right")] if len(begin) else begin
        raw = text.tobytes()
        yield pa.record_batch({"label": label.view(np.int64), "lang": pa.array([names[c] for c in codes[at].tolist()], pa.string()),
                               "word": pa.array([raw[b:e] for b, e in zip(begin.tolist(), end.tolist())], pa.binary()).cast(pa.string()),
                               "n": n.astype(np.int64)})


def _key(words: list[np.ndarray]) -> np.ndarray:
    """One hash per phrase; that of a single word is its label."""
    key = words[0]
    for w in words[1:]:
        key = mixed(key * np.uint64(BASE) + w)
    return key


def _range(words: list[np.ndarray], hot: np.ndarray, ranges: int) -> np.ndarray:
    prefix = _key(words[:-1])
    at = np.minimum(np.searchsorted(hot, prefix), max(len(hot) - 1, 0))
    cut = hot[at] == prefix if len(hot) else np.zeros(len(prefix), bool)
    place = mixed(np.where(cut, prefix + words[-1], prefix))
    return ((place >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int32)


def _counted_phrases(batches, n: int, frequent: bytes, hot: np.ndarray, ranges: int):
    """Each chunk's phrases of n words whose parts may be frequent, as one automaton per prefix range."""
    table = np.frombuffer(frequent, np.uint8)
    for labels, piece, *_ in _chunks(batches):
        m = len(labels) - n + 1
        if m <= 0:
            continue
        part = _key([labels[i:len(labels) - n + 2 + i] for i in range(n - 1)])
        bit = part & np.uint64((1 << BITS) - 1)
        known = (table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        at = np.flatnonzero((piece[:m] == piece[n - 1:]) & known[:-1] & known[1:])
        words, counts = summed([labels[at + i] for i in range(n)], np.ones(len(at), np.int64))
        home = _range(words, hot, ranges)
        order = np.argsort(home, kind="stable")
        cuts = np.flatnonzero(np.diff(home[order], prepend=-1))
        parts = [Transducer.build([w[o] for w in words], counts[o]).to_bytes() for o in np.split(order, cuts[1:])] if len(cuts) else []
        yield pa.record_batch({"range": pa.array(home[order][cuts], pa.int32()), "counts": pa.array(parts, pa.binary())})


def _united(least: int):
    def unite(table: pa.Table) -> pa.Table:
        """The automata of one range as one."""
        whole = Transducer.union([Transducer.from_bytes(b.as_py()) for b in table["counts"]], least)
        return pa.table({"range": table["range"][:1], "counts": pa.array([whole.to_bytes()], pa.binary())})
    return unite


def _listed(batches, n: int):
    """The phrases of the automata as rows."""
    for batch in batches:
        for data in batch["counts"]:
            words, counts = Transducer.from_bytes(data.as_py()).phrases()
            columns = {f"w{i + 1}": words[i].view(np.int64) for i in range(n)}
            yield pa.record_batch({"key": _key(words).view(np.int64), **columns, "a": counts.astype(np.int64)})


def _placed(batches, hot: np.ndarray, ranges: int):
    for batch in batches:
        words = [batch[c].to_numpy().view(np.uint64) for c in ("w1", "w2")]
        yield pa.record_batch({"range": _range(words, hot, ranges), "w1": batch["w1"], "w2": batch["w2"]})


def _looked_up(counts: pa.Table, asked: pa.Table) -> pa.Table:
    """The counts of the asked pairs of one range."""
    words = [asked[c].to_numpy().view(np.uint64) for c in ("w1", "w2")]
    found = Transducer.from_bytes(counts["counts"][0].as_py()).compose(words) if len(counts) else np.zeros(len(asked), np.int64)
    return pa.table({"w1": asked["w1"], "w2": asked["w2"], "f": found.astype(np.int64)})


def _bit_table(parts: DataFrame) -> bytes:
    """Which remainders of the frequent phrases' keys occur: 4 MB, whatever the corpus."""
    place = F.col("key").bitwiseAND(F.lit((1 << BITS) - 1)) + 1
    rows = (parts.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("bit"))
            .groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    table = bytearray(1 << BITS - 3)
    for r in rows:
        table[(r.bucket - 1) * 4096:r.bucket * 4096] = r.bits
    return bytes(table)


class PhraseCounts:
    """Counts of the words, pairs and triples that occur at least ``least`` times, per language.

    docs: ``text`` and ``lang``; null texts are empty, a null language is ``und``.
    ``words``: ``label``, ``lang``, ``word`` and ``f``; ``totals``: all word occurrences
    per language; ``pairs`` and ``triples``: labels ``w1`` to ``w3`` and the count ``a``.
    Two words with one label would be counted as one; that stops the run with an error.
    """

    def __init__(self, docs: DataFrame, least: int):
        spark = docs.sparkSession
        ship_package(spark)
        self.spark, self.folder = spark, f"{checkpoint_root(spark)}/phrases-{uuid.uuid4().hex}"
        texts = docs.select("text", F.col("lang").cast("string").alias("lang"))
        seen = self._keep("seen", texts.mapInArrow(_counted_words, "label long, lang string, word string, n long"))
        self.totals = self._keep("totals", seen.groupBy("lang").agg(F.sum("n").alias("n")))
        other = F.xxhash64("lang", "word")
        sums = seen.groupBy("label").agg(F.sum("n").alias("f"), F.min(other).alias("low"), F.max(other).alias("high"))
        clear = F.when(F.col("low") == F.col("high"), F.col("f")).otherwise(F.raise_error(F.lit("two words have the same label")).cast("long"))
        frequent = self._keep("frequent", sums.select("label", clear.alias("f")).filter(F.col("f") >= least))
        self.words = self._keep("words", seen.select("label", "lang", "word").join(frequent, "label").distinct())
        total = self.totals.agg(F.sum("n")).first()[0] or 0
        self.ranges, self.hot = max(8, -(-total // PER_RANGE)), {}
        parts = frequent.select(F.col("label").alias("key"), F.col("f").alias("a"))
        for n in (2, 3):
            heavy = [r.key for r in parts.filter(F.col("a") >= max(least, total / self.ranges)).select("key").collect()]
            self.hot[n] = np.sort(np.array(heavy, np.int64).view(np.uint64))
            count = partial(_counted_phrases, n=n, frequent=_bit_table(parts), hot=self.hot[n], ranges=self.ranges)
            shards = texts.mapInArrow(count, "range int, counts binary")
            united = self._keep(f"automata-{n}", shards.groupBy("range").applyInArrow(_united(least), "range int, counts binary"))
            columns = ", ".join(f"w{i + 1} long" for i in range(n))
            parts = self._keep(f"phrases-{n}", united.mapInArrow(partial(_listed, n=n), f"key long, {columns}, a long"))
            if n == 2:
                self.automata = united
                self.pairs = parts.drop("key")
        self.triples = parts.drop("key")

    def _keep(self, name: str, df: DataFrame) -> DataFrame:
        df.write.parquet(f"{self.folder}/{name}")
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def counts_of(self, pairs: DataFrame) -> DataFrame:
        """The count ``f`` of each asked pair (``w1``, ``w2``), from the automaton of its range."""
        asked = pairs.select("w1", "w2").distinct().mapInArrow(partial(_placed, hot=self.hot[2], ranges=self.ranges), "range int, w1 long, w2 long")
        return self.automata.groupBy("range").cogroup(asked.groupBy("range")).applyInArrow(_looked_up, "w1 long, w2 long, f long")


def collocations(docs: DataFrame, least: int = 10, covered: int = 50) -> DataFrame:
    """Phrases of two or three words with their scores: ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    a: occurrences, at least ``least``; l and r: those of the two parts at the cut that
    scores lowest (the first such cut); score: a * a / (l * r) in millionths, rounded down.
    A pair is left out if a triple that contains it has at least ``covered`` percent of its
    occurrences.  Texts are lower-cased from A to Z; phrases do not cross ``. , ; : ! ?`` or
    line ends.  Products are exact up to counts of about 10^15.
    """
    counted = PhraseCounts(docs, least)
    word = lambda i: counted.words.select(F.col("label").alias(f"w{i}"), F.col("word").alias(f"t{i}"), F.col("f").alias(f"f{i}"),
                                          *(["lang"] if i == 1 else []))
    cut = lambda k, l, r: F.struct(F.expr(f"cast(cast({PER_MILLION} as decimal(7)) * a * a div (cast({l} as decimal(19)) * {r}) as long)").alias("score"),
                                   F.lit(k).alias("k"), F.col(l).alias("l"), F.col(r).alias("r"))
    longer = counted.triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"), "a")
    longer = longer.groupBy("p.w1", "p.w2").agg(F.max("a").alias("longest"))
    pairs = counted.pairs.join(longer, ["w1", "w2"], "left").filter(F.coalesce(F.col("longest") * 100 < F.col("a") * covered, F.lit(True)))
    pairs = pairs.join(word(1), "w1").join(word(2), "w2").select("lang", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", cut(1, "f1", "f2").alias("cut"))
    asked = counted.triples.select("w1", "w2").union(counted.triples.select("w2", "w3"))
    parts = counted._keep("parts", counted.counts_of(asked))
    triples = (counted.triples.join(parts.withColumnRenamed("f", "f12"), ["w1", "w2"])
               .join(parts.toDF("w2", "w3", "f23"), ["w2", "w3"]).join(word(1), "w1").join(word(2), "w2").join(word(3), "w3")
               .select("lang", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", F.least(cut(1, "f1", "f23"), cut(2, "f12", "f3")).alias("cut")))
    return (pairs.union(triples).join(counted.totals, "lang")
            .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))


def best(phrases: DataFrame, count: int) -> DataFrame:
    """The first ``count`` phrases of each language by score, then occurrences, then the phrase in byte order, with their ``rank``."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return phrases.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count)
