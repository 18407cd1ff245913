"""License phrases and license texts in documents.

All templates form one generalised suffix automaton over words. A document is
streamed through it once, which gives at every word the longest stretch ending
there that stands in some template. Phrases are read off directly. Long
stretches that follow one another in the document and in a template are
chained, so a license text is still found when words of it were changed or
left out; it counts once the chain covers enough of the template.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.license_texts import TEXTS
from keyflow.llm.tables import read_table
from keyflow.llm.words import alphanumeric

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# Words of a stretch that takes part in a chain, and words that may lie between two of them, at most.
LONG = 4
GAP = 20
# The part of a template that a chain has to cover.
COVERED = 0.5

FOUND = "struct<n_words:long,spans:array<struct<label:string,phrase:boolean,start:long,end:long,covered:double>>>"


class Span(NamedTuple):
    """Words `start` to `end` (exclusive) of a text: a phrase, or a covered part of a license text."""

    label: str
    phrase: bool
    start: int
    end: int
    covered: float


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a short text."""
    return [w for part in alphanumeric(text) for w in part.split()]


class TemplateAutomaton:
    """The suffix automaton of several templates.

    State 0 stands for the empty stretch. State `s` stands for stretches of up
    to longest[s] words that end at the same places of the templates; link[s]
    is the state of the longest shorter one that ends at more places.
    """

    def __init__(self, phrases: dict[str, str], texts: dict[str, str]) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.longest = [-1], [0]
        phrase_words = {label: [] for label in phrases.values()}
        for phrase, label in phrases.items():
            phrase_words[label].append(words_of(phrase))
        self.templates = [(label, len(words_of(t))) for label, t in texts.items()]
        whole = [words_of(t) for t in texts.values()]
        for words in [*whole, *[w for many in phrase_words.values() for w in many]]:
            last = 0
            for w in words:
                last = self._extend(last, w)
        # What ends at a state also ends at all states that link to it.
        by_length = sorted(range(1, len(self.next)), key=self.longest.__getitem__)
        self.phrases: list[list[tuple[int, str]]] = [[] for _ in self.next]
        for label, many in phrase_words.items():
            for words in many:
                self.phrases[self._state_of(words)].append((len(words), label))
        for s in by_length:
            self.phrases[s] += self.phrases[self.link[s]]
        self.places: list[set[tuple[int, int]]] = [set() for _ in self.next]
        for number, words in enumerate(whole):
            s = 0
            for at, w in enumerate(words):
                s = self.next[s][w]
                self.places[s].add((number, at + 1))
        for s in reversed(by_length):
            if self.longest[self.link[s]] >= LONG:
                self.places[self.link[s]] |= self.places[s]

    def _state_of(self, words: list[bytes]) -> int:
        s = 0
        for w in words:
            s = self.next[s][w]
        return s

    def _new(self, longest: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state whose longest stretch is that of `before` followed by `word`, which is known already."""
        there = self.next[before][word]
        if self.longest[there] == self.longest[before] + 1:
            return there
        copy = self._new(self.longest[before] + 1, dict(self.next[there]), self.link[there])
        self.link[there] = copy
        while before >= 0 and self.next[before].get(word) == there:
            self.next[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        """Add `word` behind the template read so far, which ends at state `last`."""
        if word in self.next[last]:
            return self._split(last, word)
        new = self._new(self.longest[last] + 1, {}, 0)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def scan(self, text: str | None) -> tuple[int, list[Span]]:
        """The number of words of `text`, and its phrases and license texts by start."""
        n, state, length = 0, 0, 0
        found: list[Span] = []
        stretches: list[tuple[int, int, int]] = []  # state, end, length: each can't be continued
        follow, link, longest, phrases = self.next, self.link, self.longest, self.phrases
        for part in alphanumeric(text):
            words = part.split()
            for at, word in enumerate(words, n + 1):
                following = follow[state].get(word)
                if following is None:
                    if not state:
                        continue
                    if length >= LONG:
                        stretches.append((state, at - 1, length))
                    while following is None and state:
                        state = link[state]
                        length = longest[state]
                        following = follow[state].get(word)
                    if following is None:
                        continue
                state = following
                length += 1
                if phrases[state]:
                    found += [Span(label, True, at - size, at, 1.0) for size, label in phrases[state] if size <= length]
            n += len(words)
        if length >= LONG:
            stretches.append((state, n, length))
        return n, sorted([*found, *self._chained(stretches)], key=lambda s: (s.start, s.end, s.label))

    def _chained(self, stretches: Iterable[tuple[int, int, int]]) -> list[Span]:
        """License texts covered by chains of stretches, each chain used once."""
        # By template, the chains that may go on: end in the text, end in the template, start in the text, words covered.
        open_: dict[int, list[tuple[int, int, int, int]]] = {}
        best: dict[tuple[int, int], Span] = {}  # by template and start in the text
        for state, end, length in stretches:
            for number, place in self.places[state]:
                chains = [c for c in open_.get(number, ()) if end - length - c[0] <= GAP]
                start, covered = end - length, length
                for text_end, template_end, first, words in chains:
                    more = min(length, place - template_end, end - text_end)  # stretches may overlap
                    if more > 0 and words + more > covered:
                        start, covered = first, words + more
                # Of chains that end at the same place of the template, the fullest one is enough.
                chains = [c for c in chains if c[1] != place or c[3] > covered]
                open_[number] = [*chains, (end, place, start, covered)]
                label, size = self.templates[number]
                if covered >= COVERED * size:
                    span = Span(label, False, start, end, covered / size)
                    if (number, start) not in best or best[number, start].covered < span.covered:
                        best[number, start] = span
        kept: list[Span] = []
        last = None
        for (number, _), span in sorted(best.items()):  # where two overlap, the fuller one stays
            if last == number and span.start < kept[-1].end:
                if span.covered > kept[-1].covered:
                    kept[-1] = span
            else:
                kept.append(span)
            last = number
        return kept


def license_spans(text: Column | str, phrases: dict[str, str] = PHRASES, texts: dict[str, str] = TEXTS) -> Column:
    """The number of words of `text`, and the license phrases and license texts in it, by start.

    Spans count words from 0, ends are exclusive, and `covered` is the part of
    the phrase or license text that is there. Null counts as empty.
    """
    automaton = TemplateAutomaton(phrases, texts)

    @F.pandas_udf(FOUND)
    def find(column: pd.Series) -> pd.DataFrame:
        scanned = [automaton.scan(t) for t in column]
        return pd.DataFrame({"n_words": [n for n, _ in scanned], "spans": [[s._asdict() for s in spans] for _, spans in scanned]})

    return find(text)


def license_report(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): its words, the places of license phrases, and all labels.

    n_base counts the places of phrases, first_word and last_word are the
    smallest and largest word they start at (null without any). base_labels
    come from phrases, labels from license texts too. The score is the largest
    part of a phrase or license text that the document holds, 0 without any.
    """

    def labels(spans: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    found = docs.select(F.col("doc_id").cast("long"), license_spans("text").alias("found"))
    spans = F.col("found.spans")
    phrases = F.filter(spans, lambda s: s["phrase"])
    starts = F.transform(phrases, lambda s: s["start"])
    return found.select(
        "doc_id",
        "found.n_words",
        F.size(phrases).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(phrases).alias("base_labels"),
        labels(spans).alias("labels"),
        F.coalesce(F.array_max(F.transform(spans, lambda s: s["covered"])), F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and license texts of every document."""
    return license_report(read_table(spark, tables_dir, "documents"))
