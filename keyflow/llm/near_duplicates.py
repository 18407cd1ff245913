"""Near-duplicate documents: MinHash candidates, links confirmed on full shingle sets, components.

Texts with equal shingle sets form a class that its smallest document stands
for. The minima of many universal hash functions, cut into bands, put similar
classes into common buckets. Buckets become links in two ways:

1. each bucket picks a leader at random, and every class is compared with the
   closest leader of its buckets. Two such rounds join a group of copies
   without comparing all its pairs;
2. pairs that share a bucket but still no component are then all compared, so
   no link that the bands found is lost.

Before full sets are read, a pair is tested on sketches that give a lower
bound of the sets' difference; that rules out most pairs and never a link.
With 32 bands of 4 minima, a pair at the threshold of 0.75 is missed about 5
times in a million.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.components import connected_components
from keyflow.llm.tables import read_table, saved

SHINGLE_WORDS = 5
# Documents are linked from this similarity on, in hundredths: intersection over union.
SIMILARITY = 75

BANDS = 32
MINIMA = 4  # in each band
HASHES = BANDS * MINIMA

# Bits of a set's sketch. A bit tells whether an odd number of shingles falls on it, so two
# sketches differ in at most as many bits as the sets differ in shingles.
SKETCH_BITS = 2048
LEADER_ROUNDS = 2

# Candidate pairs up to this number are sent to every executor (16 bytes each); more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_random = np.random.default_rng(20)
_FACTORS = (_random.integers(0, 1 << 32, HASHES, dtype=np.uint64) | np.uint64(1)).astype(np.uint32)
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint64).astype(np.uint32)
_ODD = np.uint64(0x9E3779B97F4A7C15)

PROFILE = "doc_id long, n_shingles long, set_id binary, sketch array<long>, buckets array<long>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers over the whole range."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None) -> np.ndarray:
    """The distinct shingles of `text` as sorted 64-bit hashes.

    Words stand between ASCII white space, A-Z in lower case. A text with
    fewer than SHINGLE_WORDS words has one shingle, one without words none.
    """
    words = (text or "").encode().translate(_LOWER).split()
    if not words:
        return np.zeros(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    size = min(SHINGLE_WORDS, len(words))
    n = len(words) - size + 1
    joined = np.full(n, size, dtype=np.uint64)
    for k in range(size):
        joined = joined * _ODD + hashed[k : k + n]
    return np.unique(_mixed(joined))


def minima(found: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a non-empty shingle set."""
    x = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for at in range(0, len(x), 1024):
        np.minimum(least, (x[at : at + 1024, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def profiles(docs: DataFrame) -> DataFrame:
    """Per document: set size, set id (equal for equal sets), signature sketch and bucket of each band."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band = np.arange(BANDS, dtype=np.uint64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                found = shingles(text.as_py())
                if not len(found):  # a set of its own
                    rows.append((doc_id, 0, f"empty {doc_id}".encode(), [], []))
                    continue
                least = minima(found)
                odd = np.bincount((found % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                sketch = np.packbits(odd.astype(np.uint8)).view(np.int64)
                parts = least.reshape(BANDS, MINIMA).view(np.uint64)
                buckets = _mixed((_mixed(parts[:, 0] + band) ^ parts[:, 1]) * _ODD + band).view(np.int64)
                set_id = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((doc_id, len(found), set_id, sketch, buckets))
            types = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                names=["doc_id", "n_shingles", "set_id", "sketch", "buckets"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(profile, PROFILE)


def _difference(a: str, b: str) -> Column:
    """A lower bound of the number of shingles that only one of the profiles `a` and `b` has."""
    words = range(SKETCH_BITS // 64)
    return sum(F.bit_count(F.col(f"{a}.sketch")[k].bitwiseXOR(F.col(f"{b}.sketch")[k])) for k in words)


def _plausible(a: str, b: str) -> Column:
    """Whether sizes and sketches of the profiles `a` and `b` allow a link."""
    x, y = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    close = _difference(a, b) * (100 + SIMILARITY) <= (x + y) * (100 - SIMILARITY)
    return (F.least(x, y) * 100 >= F.greatest(x, y) * SIMILARITY) & close


def _leader_pairs(placed: DataFrame, profile: DataFrame, seed: int) -> DataFrame:
    """For each class in `placed` (bucket, doc_id, component): the closest leader of its buckets in another component."""
    chance = F.xxhash64("doc_id", "bucket", F.lit(seed))
    leaders = placed.groupBy("bucket").agg(
        F.min_by("doc_id", chance).alias("leader"),
        F.min_by("component", chance).alias("leading"),
        F.min("component").alias("least"),
        F.max("component").alias("most"),
    )
    led = placed.join(leaders.where("least < most"), "bucket").where("component != leading").select("leader", "doc_id").distinct()
    pairs = (
        led.alias("pair")
        .join(profile.alias("a"), F.col("pair.leader") == F.col("a.doc_id"))
        .join(profile.alias("b"), F.col("pair.doc_id") == F.col("b.doc_id"))
        .where(_plausible("a", "b"))
    )
    closeness = _difference("a", "b") / F.col("a.n_shingles")
    return pairs.groupBy(F.col("b.doc_id").alias("b")).agg(F.min_by("a.doc_id", closeness).alias("a"))


def confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Those of the `pairs` (a, b) of document ids whose full shingle sets are similar enough."""
    pairs = saved(pairs.select("a", "b"), "near_duplicates")
    small = pairs.count() <= BROADCAST_PAIRS

    def sets_of(ids: DataFrame, key: str) -> DataFrame:
        def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = pa.array([shingles(t.as_py()).tobytes() for t in batch.column("text")], pa.binary())
                yield batch.drop_columns(["text"]).append_column(f"{key}_set", found)

        ids = F.broadcast(ids) if small else ids
        texts = docs.select(F.col("doc_id").cast("long").alias(key), "text").join(ids, key).select(*ids.columns, "text")
        schema = ", ".join(f"{c} long" for c in ids.columns)
        return texts.mapInArrow(shingled, f"{schema}, {key}_set binary")

    @F.pandas_udf("boolean")
    def similar(a: pd.Series, b: pd.Series) -> pd.Series:
        def linked(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            both = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * both >= SIMILARITY * (len(x) + len(y) - both)

        return pd.Series([linked(x, y) for x, y in zip(a, b)], dtype=bool)

    compared = sets_of(pairs, "b").join(sets_of(pairs.select("a").distinct(), "a"), "a")
    return saved(compared.where(similar("a_set", "b_set")).select("a", "b"), "near_duplicates")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The component of every document (doc_id, text) under near-duplicate links.

    One row per row of `docs`: doc_id, n_shingles (its set's size),
    component_id (the smallest document id reachable over links, its own
    included) and kept (whether it is that document). A null or empty text is
    linked with nothing, and so is a row without an id, which is kept.
    """
    found = saved(profiles(docs), "near_duplicates")
    classes = found.where("doc_id IS NOT NULL").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    leading = saved(found.join(classes, ["set_id", "doc_id"], "left_semi").select("doc_id", "n_shingles", "sketch", "buckets"), "near_duplicates")
    profile = leading.select("doc_id", "n_shingles", "sketch")

    entries = leading.select("doc_id", F.explode("buckets").alias("bucket"))
    crowded = entries.groupBy("bucket").count().where("count > 1").select("bucket")
    shared = saved(entries.join(crowded, "bucket"), "near_duplicates")

    def placed(links: DataFrame | None) -> DataFrame:
        """The crowded buckets' classes, with the components that the links make."""
        if links is None:
            return shared.withColumn("component", F.col("doc_id"))
        component = connected_components(links).withColumnRenamed("node", "doc_id")
        return shared.join(component, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))

    links = None
    for seed in range(LEADER_ROUNDS):
        more = confirmed(_leader_pairs(placed(links), profile, seed), docs)
        links = more if links is None else links.union(more)
    now = placed(links)
    mixed = now.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    apart = saved(now.join(mixed, "bucket", "left_semi").join(profile, "doc_id"), "near_duplicates")
    a, b = apart.alias("a"), apart.alias("b")
    crossing = a.join(b, (F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") < F.col("b.component")) & _plausible("a", "b"))
    more = confirmed(crossing.select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct(), docs)

    component = connected_components(links.union(more)).withColumnRenamed("node", "class_id")
    members = found.select("doc_id", "n_shingles", "set_id").join(classes.withColumnRenamed("doc_id", "class_id"), "set_id", "left")
    joined = members.join(component, "class_id", "left")
    final = joined.withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id")))
    return final.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
