"""Secrets in texts: credentials assigned to a name, cloud access keys, long hexadecimal strings.

All rules run in one pass of a combined automaton, which finds the texts that
hold a secret; in those few the rules' spans are then read off exactly.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.automaton import compile_patterns, either_case, matching_texts
from keyflow.llm.tables import read_table


class Rule(NamedTuple):
    """A secret: what `head` matches, then characters of the class `chars`, `least` of them or more.

    Matches are leftmost and don't overlap within a rule; those with fewer
    characters than `least` are passed over, not shortened or moved.
    """

    kind: str
    head: str
    chars: str
    least: int


RULES = [
    Rule(
        "assign",
        either_case(r"(password|passwd|secret|token|api_?key)") + r"""["']?\x20*[:=]\x20*["']?""",
        "[A-Za-z0-9+/_.=-]",
        12,
    ),
    Rule("access", "AKIA", "[A-Z0-9]", 14),
    Rule("hex", "", "[0-9a-f]", 16),
]

SPANS = "array<struct<kind:string,start:int,end:int>>"
MASK = "[secret]"


def _spans(rules: list[Rule]) -> Callable[[pd.Series], list[list[tuple[str, int, int]]]]:
    """A function from texts to their spans (kind, start, end), by start and then by rule."""
    automaton = compile_patterns([f"{r.head}{r.chars}{{{r.least},}}" for r in rules])
    exact = [(r.kind, r.least, re.compile(f"{r.head}(?P<value>{r.chars}+)")) for r in rules]

    def of(texts: pd.Series) -> list[list[tuple[str, int, int]]]:
        texts = [t or "" for t in texts]
        found = []
        for text, hit in zip(texts, matching_texts(automaton, [t.encode() for t in texts])):
            spans = []
            for kind, least, pattern in exact if hit else ():
                spans += [(kind, *m.span()) for m in pattern.finditer(text) if m.end() - m.start("value") >= least]
            found.append(sorted(spans, key=lambda s: s[1]))
        return found

    return of


def secret_spans(text: Column | str, rules: list[Rule] = RULES) -> Column:
    """The secrets in `text`: kind, start and end (exclusive) in code points, by start; none for null."""
    spans = _spans(rules)

    @F.pandas_udf(SPANS)
    def find(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in s] for s in spans(texts)], dtype=object)

    return find(text)


def without_secrets(text: Column | str, rules: list[Rule] = RULES) -> Column:
    """`text` with every secret replaced by a mask; overlapping secrets get one mask; null stays null."""
    spans = _spans(rules)

    def masked(text: str, found: list[tuple[str, int, int]]) -> str:
        parts, at = [], 0
        for _, start, end in found:
            if start >= at:
                parts += [text[at:start], MASK]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    @F.pandas_udf("string")
    def mask(texts: pd.Series) -> pd.Series:
        return pd.Series([masked(t, s) if s else t for t, s in zip(texts, spans(texts))], dtype=object)

    return mask(text)


def listed(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def number_of(spans: Column | str, kind: str) -> Column:
    """How many of the spans are of `kind`."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind, the listed spans and their sha256."""
    docs = read_table(spark, tables_dir, "documents")
    found = docs.select(F.col("doc_id").cast("long"), secret_spans("text").alias("found"))
    spans = listed(F.col("found"))
    return found.select(
        "doc_id",
        *[number_of("found", r.kind).alias(f"n_{r.kind}") for r in RULES],
        F.sha2(spans, 256).alias("base_sha256"),
        spans.alias("spans"),
    )
