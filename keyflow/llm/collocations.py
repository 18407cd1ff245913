"""Phrases of two to four words that stand together more often than their parts do elsewhere.

Phrases are counted by dynamic itemset counting. The corpus is cut into
shards that are scanned in a circle. Words are counted from the start; a
longer phrase joins in as soon as both its parts, without the last and
without the first word, have been seen often enough, and stays for exactly one
full circle. So phrases of all lengths are counted in the same scans, and most
phrases never are.

Which phrases were seen often enough is kept in a table of fixed size, indexed
by a hash. Phrases that share an entry may join in needlessly or early, but
never before their parts did. So each is counted for its full circle, and
shared entries cost time but change no count.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.config import discard, run_folder
from keyflow.llm.tables import read_table
from keyflow.llm.words import Words, byte_table, mixed, slices, words_in

LONGEST = 4  # words
THRESHOLD = 30
TOP = 2000
# A phrase is dropped if a longer one around it has this part of its occurrences, in hundredths.
ABSORBED = 80

SHARDS = 2
# Entries of the table of frequent phrases: a power of two from 2**15 on, a byte each on every worker.
ENTRIES = 1 << 25
NEVER = 255

# Bytes of text whose phrases are counted before they leave the worker.
BUFFER = 4 << 20

WORDS = [f"w{k + 1}" for k in range(LONGEST)]
KEYS = ["lang", *WORDS, "word", "joined"]
COUNTS = f"lang string, {', '.join(f'{w} long' for w in WORDS)}, word string, joined int, count long"

# Punctuation and line ends that phrases can't cross; one of them stands for all.
_SEPARATORS = b".,;:!?\n\x0b\x0c\r"
_SEPARATOR = b"."
_PREPARED = byte_table(b"\t").translate(bytes(46 if b in _SEPARATORS else b for b in range(256)))


def _extended(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases continued by one more word each."""
    return mixed(hashes * np.uint64(3) + words)


def _entries(hashes: np.ndarray, entries: int) -> np.ndarray:
    """Places of phrases in a table of `entries`."""
    return (hashes & np.uint64(entries - 1)).astype(np.int64)


class PhraseCounter:
    """Counts the phrases that take part in scan number `scan`.

    `frequent` says, by entry, after which scan a phrase there had been seen
    often enough.
    """

    def __init__(self, frequent: np.ndarray, scan: int, shards: int) -> None:
        self.frequent, self.scan, self.shards = frequent, scan, shards

    def _since(self, phrases: np.ndarray) -> np.ndarray:
        return self.frequent[_entries(phrases, len(self.frequent))]

    def counts(self, lang: str, texts: list[str]) -> Iterator[pa.RecordBatch]:
        """Counts of words (in scans of the first circle) and of phrases in texts of one language."""
        data = _SEPARATOR.join(t.encode("utf-8", "replace").translate(_PREPARED) for t in texts)
        carried = b""
        for part in slices(data, BUFFER):
            part = carried + part
            words = words_in(part, b" " + _SEPARATOR)
            # Phrases that begin in the last words may go on in the next stretch.
            begins = max(0, len(words.starts) - LONGEST + 1)
            yield from self._counted(lang, part, words, begins)
            carried = part[words.starts[begins] :] if begins < len(words.starts) else b""
        words = words_in(carried, b" " + _SEPARATOR)
        yield from self._counted(lang, carried, words, len(words.starts))

    def _counted(self, lang: str, data: bytes, words: Words, begins: int) -> Iterator[pa.RecordBatch]:
        """Counts of what begins in the first `begins` words of `data`."""
        if not begins:
            return
        word = _extended(words_in(b"=" + lang.encode("utf-8", "replace"), b"").hashes, words.hashes)
        if self.scan < self.shards:
            distinct, first, times = np.unique(word[:begins], return_index=True, return_counts=True)
            named = [data[a:b].decode("utf-8", "replace") for a, b in zip(words.starts[first], words.ends[first])]
            yield self._batch(lang, [distinct], times, np.zeros(len(times), np.int64), named)
            yield self._batch(lang, [], np.array([begins]), np.zeros(1, np.int64))
        piece = np.cumsum(np.frombuffer(data, np.uint8) == ord(_SEPARATOR), dtype=np.int32)[words.starts]
        parted = piece[1:] != piece[:-1]
        phrase, since = word, self._since(word)
        for size in range(2, LONGEST + 1):
            # A phrase of `size` words joins in after both its parts of one word less were frequent.
            joined = np.maximum(since[:-1], since[1:]).astype(np.int64) + 1
            if size == 2:
                joined[parted] = NEVER + 1
            phrase = _extended(phrase[:-1], word[size - 1 :])
            counted = np.flatnonzero((joined <= self.scan) & (self.scan < joined + self.shards))
            counted = counted[counted < begins]
            if len(counted):
                _, first, times = np.unique(phrase[counted], return_index=True, return_counts=True)
                at = counted[first]
                yield self._batch(lang, [word[at + k] for k in range(size)], times, joined[at])
            since = np.full(len(phrase), NEVER, dtype=np.uint8)
            possible = np.flatnonzero(joined <= NEVER)
            # Another phrase may have filled the entry before this one could join in.
            since[possible] = np.maximum(self._since(phrase[possible]), joined[possible] - 1)

    def _batch(self, lang: str, words: list[np.ndarray], times: np.ndarray, joined: np.ndarray, named: list[str] | None = None) -> pa.RecordBatch:
        n = len(times)
        absent = pa.nulls(n, pa.int64())
        columns = [pa.array(w.view(np.int64)) for w in words] + [absent] * (LONGEST - len(words))
        text = pa.nulls(n, pa.string()) if named is None else pa.array(named, pa.string())
        values = [pa.array([lang] * n, pa.string()), *columns, text, pa.array(joined, pa.int32()), pa.array(times, pa.int64())]
        return pa.RecordBatch.from_arrays(values, names=[*KEYS, "count"])


def scan_shard(docs: DataFrame, frequent: Broadcast, scan: int, shards: int) -> DataFrame:
    """Counts of the words and phrases that take part in scan number `scan`, in its shard of `docs` (lang, text).

    `frequent` holds the table of frequent phrases, compressed.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PhraseCounter(np.frombuffer(zlib.decompress(frequent.value), np.uint8), scan, shards)
        waiting: dict[str, list[str]] = {}
        size = 0
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                text = text.as_py()
                waiting.setdefault(lang, []).append(text)
                size += len(text)
                if size >= BUFFER:
                    for own, texts in waiting.items():
                        yield from counter.counts(own, texts)
                    waiting, size = {}, 0
        for own, texts in waiting.items():
            yield from counter.counts(own, texts)

    shard = F.pmod(F.xxhash64("text"), F.lit(shards)) == scan % shards
    return docs.where(shard).mapInArrow(count, COUNTS)


def entries_of(phrases: DataFrame, entries: int) -> np.ndarray:
    """The entries that phrases of up to LONGEST - 1 words have in the table of frequent ones.

    The driver receives one bit per entry of the table, however many phrases there are.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [batch.column(w) for w in WORDS[:-1]]
            phrase = words[0].to_numpy().view(np.uint64)
            for w in words[1:]:
                there = w.is_valid().to_numpy(zero_copy_only=False)
                longer = _extended(phrase, w.fill_null(0).to_numpy().view(np.uint64))
                phrase = np.where(there, longer, phrase)
            yield pa.RecordBatch.from_arrays([pa.array(_entries(phrase, entries) + 1)], names=["entry"])

    placed = phrases.select(*WORDS[:-1]).mapInArrow(place, "entry long")
    bitmap = F.bitmap_construct_agg(F.bitmap_bit_position("entry")).alias("bits")
    found = np.zeros(entries, dtype=bool)
    for row in placed.groupBy(F.bitmap_bucket_number("entry").alias("bucket")).agg(bitmap).collect():
        bits = np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little")
        found[(row["bucket"] - 1) * len(bits) : row["bucket"] * len(bits)] = bits
    return found


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD, shards: int = SHARDS, entries: int = ENTRIES) -> DataFrame:
    """The words and phrases of `docs` (lang, text) that occur `threshold` times or more in their language.

    Columns: lang, the hashes w1 to w4 of the words (null behind the last),
    word (the text of a single word) and count. A row without any of these
    holds the number of all words of the language.
    """
    spark = docs.sparkSession
    frequent = np.full(entries, NEVER, dtype=np.uint8)
    counts, path = None, None
    scan, latest = 0, 0
    while scan <= latest + shards:  # phrases that joined in last still complete their circle
        shared = spark.sparkContext.broadcast(zlib.compress(frequent, 1))
        found = scan_shard(docs, shared, scan, shards)
        if counts is not None:
            still = (F.col("joined") + shards > scan) | (F.col("count") >= threshold) | F.col("w1").isNull()
            found = found.unionByName(counts.where(still))
        before, path = path, run_folder(spark, "collocations")
        found.groupBy(*KEYS).agg(F.sum("count").alias("count")).write.parquet(path)
        shared.destroy()
        if before:
            discard(spark, before)
        counts = spark.read.schema(COUNTS).parquet(path)
        often = counts.where((F.col("count") >= threshold) & F.col("w1").isNotNull() & F.col(WORDS[-1]).isNull())
        new = entries_of(often, entries) & (frequent == NEVER)
        if new.any():
            frequent[new] = scan
            latest = scan
        scan += 1
    return counts.where((F.col("count") >= threshold) | F.col("w1").isNull()).drop("joined")


def _of(counted: DataFrame, part: str, count: str) -> DataFrame:
    """Counts to be looked up by the words of a phrase's `part`."""
    return counted.select(F.col("ids").alias(part), F.col("count").alias(count))


def scored(counted: DataFrame) -> DataFrame:
    """Phrases with the counts `l` and `r` of their weakest cut and its score: 2,000,000 a / (l + r), rounded down."""
    phrases = counted.where(F.size("ids") > 1).select("lang", "ids", F.col("count").alias("a"))
    cuts = F.transform(
        F.sequence(F.lit(1), F.size("ids") - 1),
        lambda k: F.struct(k.alias("k"), F.slice("ids", F.lit(1), k).alias("left"), F.slice("ids", k + 1, F.size("ids")).alias("right")),
    )
    cut = phrases.select("*", F.inline(cuts)).join(_of(counted, "left", "l"), "left").join(_of(counted, "right", "r"), "right")
    # Decimals, since the product may pass 64 bits.
    score = F.expr("(CAST(a AS DECIMAL(19,0)) * 2000000) DIV CAST(l + r AS DECIMAL(19,0))")
    weakest = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    return cut.groupBy("lang", "ids", "a").agg(weakest).select("lang", "ids", "a", "cut.l", "cut.r", "cut.score")


def absorbed(counted: DataFrame) -> DataFrame:
    """The phrases that have a longer one around them in most places."""
    longer = counted.where(F.size("ids") > 2)
    size = F.size("ids")
    inner = F.flatten(
        F.transform(
            F.sequence(F.lit(2), size - 1),
            lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: F.slice("ids", at, n)),
        )
    )
    around = longer.select(F.explode(inner).alias("ids"), F.col("count").alias("around")).groupBy("ids").agg(F.max("around").alias("around"))
    return counted.join(around, "ids").where(F.col("around") * 100 >= F.col("count") * ABSORBED).select("ids")


def collocations(docs: DataFrame, top: int = TOP, threshold: int = THRESHOLD, shards: int = SHARDS, entries: int = ENTRIES) -> DataFrame:
    """The `top` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    `a` counts the phrase, `l` and `r` the parts of its weakest cut and `n`
    all words of the language. Equal scores rank by `a` and then by phrase.
    Phrases that mostly occur within one longer phrase are left out. A null
    language is `und`, a null text has no words, and repeated rows count each.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text IS NOT NULL")
    found = frequent_phrases(texts, threshold, shards, entries)
    ids = F.filter(F.array(*WORDS), lambda w: w.isNotNull())
    counted = found.where("w1 IS NOT NULL").select("lang", ids.alias("ids"), "count")
    kept = scored(counted).join(absorbed(counted), "ids", "left_anti")

    # Only phrases that can be among the first are spelled out; ties at the end are settled by their text.
    best = [F.col("score").desc(), F.col("a").desc()]
    first = kept.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("place") <= top)
    words = found.where("word IS NOT NULL").select(F.col("w1").alias("id"), "word")
    spelled = (
        first.select("ids", F.posexplode("ids").alias("at", "id"))
        .join(words, "id")
        .groupBy("ids")
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    totals = found.where("w1 IS NULL").select("lang", F.col("count").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase"))
    ranked = first.join(spelled, "ids").join(totals, "lang").withColumn("rank", rank).where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 strongest phrases of every language in the documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
