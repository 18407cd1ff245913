"""Approximate nearest neighbours by Euclidean distance, reading few dimensions of most candidates.

Vectors are put in lists around centres. A query probes its nearest lists.
Within a list, candidates are compared in a randomly rotated basis, a block of
columns at a time: the distance over the columns so far, scaled up, estimates
the whole, and a candidate is abandoned as soon as a hypothesis test says that
it can't be among the nearest. Survivors get exact distances on the original
vectors.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table, saved

# Centres are fitted to at most so many vectors, picked by a hash of their id.
SAMPLE = 20_000
MOST_CENTRES = 1024
VECTORS_PER_CENTRE = 400
# The part of the lists that a query probes. Embeddings without clusters need most lists for a recall
# of 0.9 and more; clustered ones reach it with far fewer.
PROBED = 0.85

# A list is searched in shares of about so many vectors, each a task's work.
SHARE = 4096
COLUMNS = 16  # in a block
# Standard errors that a partial distance must lie beyond the bound: about 1 in 2000 is abandoned wrongly.
ERRORS = 3.3


class Centres(NamedTuple):
    """The centres of the lists, and the rotation of the search basis."""

    points: np.ndarray
    rotation: np.ndarray


def fit_centres(sample: np.ndarray, n_centres: int, seed: int = 0) -> Centres:
    """k-means over the sample, and a random rotation."""
    rng = np.random.default_rng(seed)
    sample = np.unique(sample, axis=0)
    points = sample[rng.permutation(len(sample))[:n_centres]].astype(float)
    for _ in range(12):
        nearest = squared_distances(sample, points).argmin(axis=1)
        for k in range(len(points)):
            if (own := sample[nearest == k]).size:
                points[k] = own.mean(axis=0)
    size = sample.shape[1]
    return Centres(points, np.linalg.qr(rng.normal(size=(size, size)))[0])


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of `a` and of `b`."""
    return np.maximum((a**2).sum(axis=1)[:, None] - 2 * a @ b.T + (b**2).sum(axis=1), 0)


def search(query: np.ndarray, vectors: np.ndarray, rotated: np.ndarray, rotation: np.ndarray, k: int) -> np.ndarray:
    """Rows of `vectors` that may be among the `k` nearest to `query`, with ties; rows come in the order that ties prefer."""
    turned = query @ rotation
    n, size = rotated.shape
    first = np.arange(min(n, 4 * k))
    exact = ((vectors[first] - query) ** 2).sum(axis=1)
    bound = np.partition(exact, min(k, len(first)) - 1)[min(k, len(first)) - 1]
    left, partial = np.arange(n), np.zeros(n)
    # Rounding in the rotated basis leaves equal vectors a tiny distance apart, which a bound of 0 would not allow.
    rounding = 1e-9 * (query**2).sum()
    for at in range(0, size, COLUMNS):
        end = min(at + COLUMNS, size)
        partial += ((rotated[left, at:end] - turned[at:end]) ** 2).sum(axis=1)
        slack = 1 + ERRORS * np.sqrt(2 * (1 / end - 1 / size)) + 1e-9
        stay = partial * size / end <= bound * slack**2 + rounding
        left, partial = left[stay], partial[stay]
        if end < size and len(left) > k:  # tighten the bound by the likeliest candidates
            likely = left[np.argpartition(partial, k - 1)[:k]]
            bound = min(bound, ((vectors[likely] - query) ** 2).sum(axis=1).max())
    return left


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The `k` nearest of `vectors` (vec_id, embedding) to each of the `queries` (same columns).

    Columns query_id, rank (from 1), vec_id and score, the exact distance in
    double precision; ties go to the smaller vec_id. A query's own row is no
    candidate. Vectors that are null, zero, of another length than most, or
    hold null or non-finite components take no part, nor do rows without id.
    """
    spark = vectors.sparkSession
    usable = lambda df: df.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.col("embedding").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    vectors, queries = usable(vectors), usable(queries)
    sizes = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    result = "query_id long, rank int, vec_id long, score double"
    if sizes is None:
        return spark.createDataFrame([], result)
    size, total = sizes
    vectors, queries = (df.where(F.size("embedding") == size) for df in (vectors, queries))
    grain = F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
    sample = vectors.where(grain < int(min(1.0, SAMPLE / total) * 1_000_000) + 1).toPandas().sort_values("vec_id")
    n_centres = int(min(MOST_CENTRES, max(1, total // VECTORS_PER_CENTRE)))
    model = fit_centres(np.stack(sample["embedding"]) if len(sample) else np.ones((1, size)), n_centres)
    shared = spark.sparkContext.broadcast(model)
    probed = math.ceil(PROBED * len(model.points))

    def lists_of(n: int):
        @F.pandas_udf("array<int>")
        def near(embedding: pd.Series) -> pd.Series:
            if not len(embedding):
                return pd.Series([], dtype=object)
            far = squared_distances(np.stack(embedding), shared.value.points)
            return pd.Series(list(np.argsort(far, axis=1, kind="stable")[:, :n].astype(np.int32)), dtype=object)

        return near

    placed = saved(vectors.withColumn("list", lists_of(1)("embedding")[0]), "neighbours")
    shares = placed.groupBy("list").agg(F.ceil(F.count("*") / SHARE).cast("int").alias("shares"))
    members = placed.join(F.broadcast(shares), "list").withColumn("share", F.pmod(F.xxhash64("vec_id"), "shares").cast("int")).drop("shares")
    asked = (
        queries.withColumn("list", F.explode(lists_of(probed)("embedding")))
        .join(F.broadcast(shares), "list")
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        .drop("shares")
    )

    def compare(asked: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(members):
            members = members.sort_values("vec_id")
            ids, rows = members["vec_id"].to_numpy(), np.stack(members["embedding"])
            rotated = rows @ shared.value.rotation
            for query_id, query in zip(asked["vec_id"], asked["embedding"]):
                left = search(query, rows, rotated, shared.value.rotation, k + 1)
                left = left[ids[left] != query_id]
                score = np.sqrt(((rows[left] - query) ** 2).sum(axis=1))
                best = np.lexsort((ids[left], score))[:k]
                found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[left][best], "score": score[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    near = (
        asked.groupBy("list", "share")
        .cogroup(members.groupBy("list", "share"))
        .applyInPandas(compare, "query_id long, vec_id long, score double")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id")).cast("int")
    return near.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 10 nearest vectors to every hundredth one, among all vectors."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)
