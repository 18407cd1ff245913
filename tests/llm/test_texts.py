"""License scans, collocations and ranked search against brute-force versions on texts made up for the tests."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from keyflow.llm import collocations, licenses, search
from keyflow.llm.license_texts import TEXTS
from keyflow.llm.words import words_in


def ascii_lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


def test_words_and_their_hashes(monkeypatch):
    monkeypatch.setattr("keyflow.llm.words.SLICE", 64)  # so that words lie across the edges
    rng = random.Random(1)
    seen = {}
    for _ in range(200):
        text = "".join(rng.choices("ab  .é\0", k=rng.choice([0, 3, 60, 400]))).encode()
        found = words_in(text, b" .")
        expected = [(m.start(), m.end()) for m in re.finditer(rb"[^ .]+", text)]
        assert list(zip(found.starts, found.ends)) == expected
        for (a, b), h in zip(expected, found.hashes.tolist()):
            assert seen.setdefault(text[a:b], h) == h
    assert len(set(seen.values())) == len(seen) > 100


# Licenses

WORDS = ["gnu", "General", "public", "LICENSE", "apache", "cc", "by", "mit", "é"]


def phrase_places(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))
    places = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    return len(words), sorted(places)


def test_license_report_equals_a_plain_search(spark):
    rng = random.Random(2)
    texts = [rng.choice([" ", "-", "\n"]).join(rng.choices(WORDS, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [None, "", "MIT License " * 5000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, labels string")
    rows = {r["doc_id"]: r for r in licenses.license_report(docs).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        n, places = phrase_places(text)
        own = ",".join(sorted({label for _, label in places}))
        starts = [start for start, _ in places] or [None]
        assert tuple(rows[i])[:6] == (i, n, len(places), starts[0], starts[-1], own), text
        assert rows[i]["labels"] == own and rows[i]["score"] == float(bool(places))
    assert licenses.license_report(docs.limit(0)).count() == 0


@pytest.mark.parametrize("label", sorted(TEXTS))
def test_changed_license_texts_are_found(label):
    automaton = licenses.TemplateAutomaton(licenses.PHRASES, TEXTS)
    words = TEXTS[label].split()
    changed = [w for i, w in enumerate(words) if i % 25 != 12]  # made up: an editor dropped some words
    n, spans = automaton.scan("Some words before. " * 50 + " ".join(changed).upper() + " and some behind")
    (found,) = [s for s in spans if not s.phrase]
    assert found.label == label and found.covered > 0.8 and 150 - 5 <= found.start <= 150 + 12 and found.end <= n - 3
    half = " ".join(words[: len(words) // 3])
    assert not [s for s in automaton.scan(half)[1] if not s.phrase]


# Collocations


def strongest_phrases(rows, top, threshold):
    """The defining rule, one phrase at a time."""
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(size)]))
    expected = []
    for lang, found in counts.items():
        often = {p: a for p, a in found.items() if a >= threshold}
        inside = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if 100 * a >= 80 * often[p[i : i + k]]}
        ranked = []
        for p in set(often) - inside:
            if len(p) > 1:
                score, k = min((2_000_000 * often[p] // (often[p[:k]] + often[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -often[p], " ".join(p).encode(), often[p[:k]], often[p[k:]]))
        expected += [(lang, i + 1, p.decode(), -a, left, right, n[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top])]
    return sorted(expected)


@pytest.mark.parametrize("shards", [1, 3])
def test_collocations_equal_a_count_of_everything(spark, shards):
    rng = random.Random(3)
    rows = [("xa", None), ("xb", ""), (None, "A\0 b\tc."), ("xa", "same words here, same words here")] * 3
    for k in range(400):
        words = rng.choices(["new", "York", "city", "of", "é", "one", "two", f"rare{k % 60}"], k=rng.randint(1, 60))
        rows.append((rng.choice(["xa", "xa", "xb", None]), "".join(w + rng.choice([" ", " ", "  ", "\t", ", ", "\r\n"]) for w in words)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, word string")
    got = collocations.collocations(docs, top=40, threshold=9, shards=shards, entries=1 << 15).collect()
    assert sorted(map(tuple, got)) == strongest_phrases(rows, 40, 9)


def test_phrases_that_share_entries_are_counted_whole(spark):
    rng = random.Random(6)
    rows = []
    for k in range(300):
        text = " ".join(f"w{rng.randrange(4000)}" for _ in range(30))
        rows += [("xa", f"{text}. {k} {copy}") for copy in range(rng.randint(1, 4))]
    docs = spark.createDataFrame(rows, "lang string, text string")
    got = collocations.collocations(docs, top=5000, threshold=3, entries=1 << 15).collect()  # about as many phrases as entries
    assert sorted(map(tuple, got)) == strongest_phrases(rows, 5000, 3)


def test_phrases_across_buffers_count_once(monkeypatch):
    text = "a b c d e f g h. " * 40
    frequent = np.zeros(1 << 15, np.uint8)

    def counted():
        total = Counter()
        for batch in collocations.PhraseCounter(frequent, 1, 2).counts("xa", [text, text]):
            for row in batch.to_pylist():
                total[row["w1"], row["w2"], row["w3"], row["w4"], row["word"]] += row["count"]
        return total

    whole = counted()
    monkeypatch.setattr(collocations, "BUFFER", 50)
    assert counted() == whole and sum(whole.values()) == 80 * (8 + 8 + 7 + 6 + 5)


def test_collocations_of_nothing(spark):
    docs = spark.createDataFrame([(None, None)], "lang string, text string")
    assert collocations.collocations(docs).count() == collocations.collocations(docs.limit(0)).count() == 0


# Search


def ranked(docs, queries, top):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(t))
    counts = [(i, c) for i, t in docs if (c := Counter(terms(t)))]
    n_docs, n_terms = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    asked = defaultdict(set)
    for item, text in queries:
        asked[item] |= set(terms(text))
    expected = []
    for item, wanted in asked.items():
        found = []
        for i, c in counts:
            m = 50 + (50 * c.total() * n_docs) // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * ((1_000_000_000 * c[t]) // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            if score > 0 and i is not None:
                found.append((-score, i))
        expected += [(item, k + 1, i, -s) for k, (s, i) in enumerate(sorted(found)[:top])]
    return expected


def test_search_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(search, "GROUP_QUERIES", 7)
    monkeypatch.setattr(search, "GROUP_TERMS", 40)
    rng = random.Random(4)
    vocabulary = [f"w{k}" for k in range(30)] + ["É", "ñ1"]
    text = lambda n: rng.choice([" ", "-"]).join(rng.choices(vocabulary, [1 / (k + 1) for k in range(32)], k=n))
    docs = [(i, text(rng.choice([1, 5, 5, 5, 40, 700]))) for i in range(500)] + [(900, None), (901, " ."), (None, "w1 w2")]
    docs += [(1000 + i, docs[3][1]) for i in range(40)]  # ties
    queries = [(i, text(rng.randint(1, 60))) for i in range(20)] + [(50, None), (51, "unheard of"), (3, "W7 w7"), (None, "w5")]
    d = spark.createDataFrame([(*r, 5) for r in docs], "doc_id long, text string, n int")
    q = spark.createDataFrame([(*r, 5) for r in queries], "item_id long, text string, score int")
    key = lambda r: (r[0] is None, r[0] or 0, r[1])
    got = sorted(map(tuple, search.best_documents(d, q, top=20).collect()), key=key)
    assert got == sorted(ranked(docs, queries, 20), key=key)
    assert search.best_documents(d.limit(0), q).count() == search.best_documents(d, q.limit(0)).count() == 0
