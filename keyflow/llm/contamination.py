"""Test items that leaked into training documents.

The test items are indexed for BM25. Every passage of a training document is a
query: all items above a threshold are retrieved by WAND with block maxima,
which skips blocks of items, and items in a block, whose bound stays below it.
A retrieved item counts once the document also holds most of its question and
most of its answer, word sequence by word sequence.

A copy doesn't have to be whole. Of an item without a separate answer, any
`shortest_copy` words in a row, from its start, middle or end, are found.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.tables import read_table

# A passage is two neighbouring stretches of so many words, so any stretch of text this long lies in one.
STRETCH = 64
BLOCK = 4  # entries in a block

K1, B = 1.2, 0.75

# Retrieve at this part of the score an item reaches on its own text, or less if OVERLAP of its words in a row score less.
RETRIEVED = 0.5
# Confirm when this part of the question's and of the answer's word sequences is there.
OVERLAP = 0.6
SEQUENCE_WORDS = 3

# Items indexed at a time. The driver and every worker hold one such index.
INDEXED = 2000

MATCHES = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"
_WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words; punctuation and spacing don't count."""
    return _WORD.findall((text or "").lower())


class Item(NamedTuple):
    """A test item in words."""

    item_id: int
    question: list[str]
    answer: list[str]


class ItemIndex(NamedTuple):
    """Postings by term, as parts of an entry's own score, and their maxima by block of entries.

    An entry is an item, or a part of one longer than STRETCH words.
    """

    items: list[Item]
    entries: list[int]  # the item of each entry
    terms: dict[str, int]
    postings: list[list[tuple[int, float]]]  # by term: (entry, share), by entry
    maxima: list[tuple[np.ndarray, np.ndarray]]  # by term: blocks with a posting, largest share in each


def build_index(items: Iterable[Item]) -> ItemIndex:
    """The BM25 index of the items; those without any word are left out."""
    items = [i for i in items if i.question or i.answer]
    entries, texts = [], []
    for number, item in enumerate(items):
        words = item.question + item.answer
        parts = -(-len(words) // STRETCH)
        for k in range(parts):
            entries.append(number)
            texts.append(words[k * len(words) // parts : (k + 1) * len(words) // parts])
    counts = list(map(Counter, texts))
    frequency = Counter(t for c in counts for t in c)
    terms = {t: k for k, t in enumerate(frequency)}
    idf = {t: np.log1p((len(entries) - n + 0.5) / (n + 0.5)) for t, n in frequency.items()}
    mean = sum(c.total() for c in counts) / max(1, len(counts))
    postings: list[list[tuple[int, float]]] = [[] for _ in terms]
    for entry, count in enumerate(counts):
        norm = K1 * (1 - B + B * count.total() / mean)
        scores = {t: idf[t] * n * (K1 + 1) / (n + norm) for t, n in count.items()}
        # Scale the scores so that no stretch of OVERLAP of the words stays below RETRIEVED.
        words, size = texts[entry], max(1, int(OVERLAP * len(texts[entry])))
        weakest = min(sum(scores[t] for t in set(words[a : a + size])) for a in range(len(words) - size + 1))
        own = min(sum(scores.values()), weakest / RETRIEVED)
        for t, score in scores.items():
            postings[terms[t]].append((entry, score / own))
    maxima = []
    for own_postings in postings:
        largest: dict[int, float] = {}
        for entry, share in own_postings:
            largest[entry // BLOCK] = max(share, largest.get(entry // BLOCK, 0.0))
        maxima.append((np.array(list(largest)), np.array(list(largest.values()))))
    return ItemIndex(items, entries, terms, postings, maxima)


def retrieve(index: ItemIndex, query: list[int], least: float = RETRIEVED) -> list[tuple[int, float]]:
    """All entries that the query's distinct terms give a score of `least` or more, by entry."""
    if not query:
        return []
    blocks, maxima = (np.concatenate(x) for x in zip(*[index.maxima[t] for t in query]))
    found = []
    for block in np.flatnonzero(np.bincount(blocks, maxima) >= least * 0.999):
        cursors = []  # place, postings in the block, largest share
        for term in query:
            if inside := [p for p in index.postings[term] if p[0] // BLOCK == block]:
                cursors.append([0, inside, max(share for _, share in inside)])
        while cursors:
            cursors.sort(key=lambda c: c[1][c[0]][0])
            reach, pivot = 0.0, None
            for c in cursors:
                reach += c[2]
                if reach >= least * 0.999:
                    pivot = c[1][c[0]][0]
                    break
            if pivot is None:
                break
            if cursors[0][1][cursors[0][0]][0] == pivot:
                at = [c for c in cursors if c[1][c[0]][0] == pivot]
                score = sum(c[1][c[0]][1] for c in at)
                if score >= least:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            for c in cursors:
                while c[0] < len(c[1]) and c[1][c[0]][0] < target:
                    c[0] += 1
            cursors = [c for c in cursors if c[0] < len(c[1])]
    return found


def shortest_copy(n_words: int) -> int:
    """How many words in a row of an item of `n_words` words, without a separate answer, are enough to find it."""
    return min(n_words, math.ceil(OVERLAP * max(1, n_words - SEQUENCE_WORDS + 1)) + SEQUENCE_WORDS - 1)


def _overlap(part: list[str], there: list[str]) -> float:
    """The share of the part's word sequences that `there` holds; 1 for an empty part."""
    if not part:
        return 1.0
    size = min(SEQUENCE_WORDS, len(part))
    held = set(zip(*[there[k:] for k in range(size)]))
    wanted = list(zip(*[part[k:] for k in range(size)]))
    return sum(w in held for w in wanted) / len(wanted)


def matches(index: ItemIndex, text: str | None) -> list[tuple[int, float, float, float]]:
    """The items confirmed in `text`: item id, best score, question and answer overlap, by item."""
    words = words_of(text)
    numbers = list(map(index.terms.get, words))
    stretches = [set(numbers[k : k + STRETCH]) - {None} for k in range(0, len(numbers), STRETCH)]
    found: dict[int, tuple[float, float, float]] = defaultdict(lambda: (0.0, 0.0, 0.0))
    for k, stretch in enumerate(stretches):
        passage = stretch | stretches[k + 1] if k + 1 < len(stretches) else stretch
        for entry, score in retrieve(index, list(passage)):
            item = index.items[index.entries[entry]]
            around = len(item.question) + len(item.answer)
            there = words[max(0, k * STRETCH - around) : (k + 2) * STRETCH + around]
            question, answer = _overlap(item.question, there), _overlap(item.answer, there)
            if min(question, answer) >= OVERLAP:
                found[item.item_id] = max(found[item.item_id], (min(score, 1.0), question, answer))
    return [(item, *best) for item, best in sorted(found.items())]


def item_matches(text: Column | str, index: ItemIndex) -> Column:
    """The test items that leaked into `text`, with retrieval score and overlaps; none for null or empty text."""
    shared = SparkSession.active().sparkContext.broadcast(index)

    @F.pandas_udf(MATCHES)
    def match(texts: pd.Series) -> pd.Series:
        names = ("item_id", "score", "question_overlap", "answer_overlap")
        return pd.Series([[dict(zip(names, m)) for m in matches(shared.value, t)] for t in texts], dtype=object)

    return match(text)


def indexes_of(items: DataFrame) -> Iterator[ItemIndex]:
    """Indexes of a table (item_id, question, answer), INDEXED items in each; one with no items for an empty table.

    The driver reads the table piece by piece and holds one index at a time.
    Repeated items and items without an id are indexed once and not at all.
    """
    rows = items.select("item_id", "question", "answer").where("item_id IS NOT NULL").distinct().orderBy("item_id", "question", "answer")
    parsed = (Item(r["item_id"], words_of(r["question"]), words_of(r["answer"])) for r in rows.toLocalIterator())
    yield build_index(islice(parsed, INDEXED))
    while some := list(islice(parsed, INDEXED)):
        yield build_index(some)


def index_of(items: DataFrame) -> ItemIndex:
    """The index of a table (item_id, question, answer) of at most INDEXED items."""
    index, *more = indexes_of(items)
    if more:
        raise ValueError(f"more than {INDEXED} items")
    return index


def as_questions(benchmark: DataFrame) -> DataFrame:
    """Items of one text (item_id, text) as questions without a separate answer."""
    return benchmark.select("item_id", F.col("text").alias("question"), F.lit("").alias("answer"))


def item_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document (doc_id, text) that holds an item (item_id, question, answer): a row for each item it holds.

    Columns: doc_id, item_id, score, question_overlap, answer_overlap. Texts
    that are null hold nothing; repeated documents give repeated rows.
    """
    found = None
    for index in indexes_of(items):
        matched = docs.select(F.col("doc_id").cast("long"), F.explode(item_matches("text", index)).alias("match")).select("doc_id", "match.*")
        found = matched if found is None else found.unionByName(matched)
    return found


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, a row for each item it holds."""
    return item_leaks(read_table(spark, tables_dir, "documents"), as_questions(read_table(spark, tables_dir, "benchmark")))
