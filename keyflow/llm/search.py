"""Ranked lexical search: the best documents for each of many queries, by whole-number BM25-like scores.

The index keeps documents of equal normaliser together: a stratum. Within a
stratum a term's part of the score depends on its frequency alone, so it is
computed once per frequency. The largest frequency of each term bounds what
any document of the stratum can score. Strata are visited by that bound,
highest first, and a query skips those that can't beat the documents it has.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.config import run_folder
from keyflow.llm.tables import read_table, saved
from keyflow.llm.words import alphanumeric, words_in

TOP = 50

# Queries are searched in groups of at most so many queries and, unless one alone has more, terms.
GROUP_QUERIES = 256
GROUP_TERMS = 1 << 14

# The index holds the terms that fall on a bit which some query's term sets, in a table of so many bits (a power of two).
TERM_BITS = 24

# Postings whose strata are visited together, and scores computed at a time.
BUFFER = 4 << 20
CELLS = 4 << 20

PROFILE = "doc_id long, n long, terms array<long>, tfs array<long>"
FOUND = "query int, doc_id long, score long"


def terms_of(text: str | None) -> tuple[int, np.ndarray, np.ndarray]:
    """The number of terms of `text`, its distinct terms as sorted hashes, and how often each occurs."""
    n, parts, counts = 0, [], []
    for part in alphanumeric(text):
        found, times = np.unique(words_in(part).hashes, return_counts=True)
        n += int(times.sum())
        parts.append(found)
        counts.append(times)
    if len(parts) == 1:
        return n, parts[0], counts[0]
    terms, number = np.unique(np.concatenate([np.zeros(0, np.uint64), *parts]), return_inverse=True)
    tfs = np.bincount(number, np.concatenate([np.zeros(0), *counts]), len(terms)).astype(np.int64)
    return n, terms, tfs


def _bits(terms: np.ndarray) -> np.ndarray:
    return (terms >> np.uint64(64 - TERM_BITS)).astype(np.int64)


class Group(NamedTuple):
    """Some queries: their ids, and the rows and columns of a table of queries by terms."""

    ids: list
    terms: np.ndarray
    query: np.ndarray
    term: np.ndarray


def query_groups(queries: DataFrame) -> Iterator[Group]:
    """The queries (item_id, text) in groups of bounded size. The driver holds one group at a time."""

    def grouped(ids: list, sets: list[np.ndarray]) -> Group:
        query = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        terms, term = np.unique(np.concatenate(sets), return_inverse=True)
        return Group(ids, terms, query, term)

    ids, sets, size = [], [], 0
    texts = queries.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    for row in texts.toLocalIterator():
        _, terms, _ = terms_of(row["text"])
        if ids and (len(ids) == GROUP_QUERIES or size + len(terms) > GROUP_TERMS):
            yield grouped(ids, sets)
            ids, sets, size = [], [], 0
        ids.append(row["item_id"])
        sets.append(terms)
        size += len(terms)
    if ids:
        yield grouped(ids, sets)


def profiles(docs: DataFrame, wanted: np.ndarray) -> DataFrame:
    """Per document (doc_id, text): its number of terms, and those terms whose bit in `wanted` is set, with frequencies."""
    shared = docs.sparkSession.sparkContext.broadcast(np.packbits(wanted))

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_wanted = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            sizes, terms, tfs = [], [], []
            for text in batch.column("text"):
                n, found, times = terms_of(text.as_py())
                kept = is_wanted[_bits(found)]
                sizes.append(n)
                terms.append(found[kept].view(np.int64))
                tfs.append(times[kept])
            lists = pa.list_(pa.int64())
            columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, lists), pa.array(tfs, lists)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(profile, PROFILE)


class Searcher:
    """Searches strata for one group of queries, keeping the best documents of each query."""

    def __init__(self, group: Group, weights: np.ndarray, top: int) -> None:
        self.terms, self.weights, self.top = group.terms, weights, top
        self.asks = np.zeros((len(group.ids), len(group.terms)))
        self.asks[group.query, group.term] = 1
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in group.ids]
        self.least = np.ones(len(group.ids))  # a document needs this score to matter

    def visit(self, m: np.ndarray, doc: np.ndarray, doc_ids: np.ndarray, terms: np.ndarray, tfs: np.ndarray) -> None:
        """Search documents with normalisers `m` and ids `doc_ids`; `doc` numbers the document of each posting, in order."""
        column = np.searchsorted(self.terms, terms)
        column[column == len(self.terms)] = 0
        asked = self.terms[column] == terms
        doc, column, tfs = doc[asked], column[asked], tfs[asked]
        cuts = np.flatnonzero(np.diff(m, prepend=-1, append=-1))
        strata = []
        for first, behind in zip(cuts, cuts[1:]):
            a, b = np.searchsorted(doc, [first, behind])
            if a < b:
                used, own = np.unique(column[a:b], return_inverse=True)
                different, which = np.unique(tfs[a:b], return_inverse=True)
                impacts = (1_000_000_000 * different) // (1000 * different + 20 * m[first])
                part = self.weights[used][own] * impacts[which]
                most = np.zeros(len(used), dtype=np.int64)
                np.maximum.at(most, own, part)
                bounds = self.asks[:, used] @ most
                strata.append((bounds, first, behind, used, doc[a:b], own, part))
        for bounds, first, behind, used, docs, own, part in sorted(strata, key=lambda s: -s[0].max()):
            many = max(1, CELLS // len(used))
            for at in range(first, behind, many):
                active = np.flatnonzero(bounds >= self.least)
                if not len(active):
                    break
                a, b = np.searchsorted(docs, [at, at + many])
                table = np.zeros((min(many, behind - at), len(used)))
                table[docs[a:b] - at, own[a:b]] = part[a:b]
                # Sums stay far below 2**53, so they are exact.
                scores = self.asks[np.ix_(active, used)] @ table.T
                self._keep(active, scores, doc_ids[at : at + len(table)])

    def _keep(self, queries: np.ndarray, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        good = scores >= self.least[queries, None]
        for k in np.flatnonzero(good.any(axis=1)):
            q = queries[k]
            ids = np.concatenate([self.best[q][0], doc_ids[good[k]]])
            found = np.concatenate([self.best[q][1], scores[k, good[k]].astype(np.int64)])
            order = np.lexsort((ids, -found))[: self.top]
            self.best[q] = ids[order], found[order]
            if len(order) == self.top:
                self.least[q] = found[order[-1]]

    def found(self) -> pa.RecordBatch:
        """The best documents of every query."""
        query = np.repeat(np.arange(len(self.best), dtype=np.int32), [len(ids) for ids, _ in self.best])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *[b[k] for b in self.best]]) for k in (0, 1))
        return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(scores)], names=["query", "doc_id", "score"])


def search_group(index: DataFrame, group: Group, weights: np.ndarray, top: int, id_type: str) -> DataFrame:
    """The `top` documents of `index` (m, doc_id, terms, tfs; by m) for every query of the group: item_id, rank, doc_id, score."""
    spark = index.sparkSession
    shared = spark.sparkContext.broadcast((group._replace(ids=[None] * len(group.ids)), weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searcher = Searcher(*shared.value, top)
        waiting, size = [], 0

        def visit() -> None:
            columns = pa.Table.from_batches(waiting).combine_chunks()
            m, doc_ids = columns["m"].to_numpy(), columns["doc_id"].to_numpy()
            order = np.argsort(m, kind="stable")
            place = np.empty(len(m), dtype=np.int64)
            place[order] = np.arange(len(m))
            lists = columns["terms"].combine_chunks()
            doc = place[np.repeat(np.arange(len(m)), np.diff(lists.offsets.to_numpy()))]
            by_doc = np.argsort(doc, kind="stable")
            terms = lists.flatten().to_numpy().view(np.uint64)
            tfs = columns["tfs"].combine_chunks().flatten().to_numpy()
            searcher.visit(m[order], doc[by_doc], doc_ids[order], terms[by_doc], tfs[by_doc])

        for batch in batches:
            waiting.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= BUFFER:
                visit()
                waiting, size = [], 0
        if waiting:
            visit()
        yield searcher.found()

    found = index.mapInArrow(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= top)
    ids = spark.createDataFrame(list(enumerate(group.ids)), f"query int, item_id {id_type}")
    return ranked.join(F.broadcast(ids), "query").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """The `top` documents (doc_id, text) for every query (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII letters, digits and characters beyond ASCII, A-Z
    in lower case. Only documents that share a term with a query are listed;
    equal scores rank by doc_id. Rows that share an item_id, null included,
    are one query with the terms of them all. A null or empty text has no
    terms. Rows that share a doc_id are ranked each; those without one count
    as documents but can't be found.
    """
    spark = docs.sparkSession
    wanted = np.zeros(1 << TERM_BITS, dtype=bool)
    for group in query_groups(queries):
        wanted[_bits(group.terms)] = True
    profile = saved(profiles(docs, wanted), "search").where("n > 0")
    n_docs, n_terms = profile.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequency = saved(profile.select(F.explode("terms").alias("term")).groupBy("term").count(), "search")
    m = F.expr(f"50 + (50 * n * {n_docs}L) DIV {max(1, n_terms)}L").alias("m")
    strata = profile.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).select(m, "doc_id", "terms", "tfs")
    index = saved(strata.repartitionByRange("m", "doc_id").sortWithinPartitions("m", "doc_id"), "search")

    id_type = queries.schema["item_id"].dataType.simpleString()
    schema = f"item_id {id_type}, rank int, doc_id long, score long"
    path = run_folder(spark, "search")
    spark.createDataFrame([], schema).write.parquet(path)
    for group in query_groups(queries):
        weights = np.zeros(len(group.terms), dtype=np.int64)
        asked = spark.createDataFrame([(t,) for t in group.terms.view(np.int64).tolist()], "term long")
        for row in frequency.join(F.broadcast(asked), "term").collect():
            at = np.searchsorted(group.terms, np.uint64(row["term"] & (1 << 64) - 1))
            weights[at] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row["count"] + 1)))
        search_group(index, group, weights, top, id_type).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def benchmark_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
