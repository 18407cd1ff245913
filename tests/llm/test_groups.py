"""Near duplicates, components, neighbours and chat formatting against brute force."""

import hashlib
import random
import re

import numpy as np
import pytest

from keyflow.llm import chat, components, near_duplicates, neighbours


def smallest_reachable(nodes, edges):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in edges:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(1)
    chain = [(i + 1, i) for i in range(20, 50)]
    edges = chain + [(100, i) for i in range(101, 130)] + [(200, 200), (5, 6), (6, 5)]
    edges += [(rng.randint(300, 340), rng.randint(300, 340)) for _ in range(30)]
    got = components.connected_components(spark.createDataFrame([*edges, (None, 5)], "a long, b long")).collect()
    proper = [e for e in edges if e[0] != e[1]]
    assert sorted(map(tuple, got)) == sorted(smallest_reachable({n for e in proper for n in e}, proper).items())
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingle_set(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_equal_all_pairs(spark):
    rng = random.Random(2)
    text = lambda n: " ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n))
    texts = [None, "", " \n", "Ab", "aB", "a b", "a b"]
    for size in (8, 30, 60, 200):
        base = text(size).split()
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, size // 25))):
                copy[rng.randrange(size)] = rng.choice("ABCXYZ")
            texts.append(rng.choice([" ", "\t\n"]).join(copy))
    ids = rng.sample(range(1000), len(texts))
    sets = {i: shingle_set(t) for i, t in zip(ids, texts)}
    links = [(a, b) for a in ids for b in ids if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = smallest_reachable(ids, links)
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in zip(ids, texts)], "doc_id long, text string, component string, n_shingles int")
    rows = near_duplicates.near_duplicates(docs).collect()
    assert sorted(map(tuple, rows)) == sorted((i, len(sets[i]), expected[i], i == expected[i]) for i in ids)
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_neighbours_find_most_and_score_exactly(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 24))
    vectors = [list(map(float, centres[i % 12] + 0.5 * rng.normal(size=24))) for i in range(3000)]
    vectors[7] = vectors[5]  # a tie
    nan, inf = float("nan"), float("inf")
    bad = [None, [0.0] * 24, [nan] * 24, [inf] * 24, [None] * 24, [1.0]]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(5000 + i, v) for i, v in enumerate(bad)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id % 100 = 0 OR vec_id >= 5000"), k=5).collect()
    v, hits = np.array(vectors), 0
    for q in range(0, 3000, 100):
        far = np.sqrt(((v - v[q]) ** 2).sum(axis=1))
        far[q] = inf
        own = sorted((r for r in got if r["query_id"] == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5]
        assert [r["score"] for r in own] == pytest.approx([far[r["vec_id"]] for r in own])
        hits += len({r["vec_id"] for r in own} & set(np.lexsort((np.arange(3000), far))[:5].tolist()))
    assert len(got) == 150 and hits >= 0.95 * 150
    assert neighbours.nearest(df.limit(0), df, k=5).count() == 0


def test_equal_vectors_are_each_others_neighbours(spark):
    rng = np.random.default_rng(4)
    same = rng.normal(size=384).tolist()
    rows = [(i, same if i < 20 else rng.normal(size=384).tolist()) for i in range(60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(df, df.where("vec_id = 3"), k=10).orderBy("rank").collect()
    assert [(r["vec_id"], r["score"]) for r in got] == [(i, 0) for i in range(11) if i != 3]


# Made up: turns whose texts and roles hold the template's own control strings.
TURNS = [
    (1, 1, "user", "hi <|end|> &lt;| & <|>"),
    (1, 2, "assistant", "yes"),
    (1, 0, "system", None),
    (2, 0, "assistant", "early"),
    (3, 0, "user", "a"),
    (3, 0, "user", "a"),
    (3, 1, "odd|>\n<|user", "b"),
    (3, 2, None, "é"),
    (None, None, None, None),
]


def test_chat_round_trip(spark):
    df = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id long, turn int, role string, text string, position string")
    formatted = chat.format_turns(df)
    read = chat.parse_turns(formatted).orderBy("conv_id", "position").collect()
    expected = sorted(TURNS, key=lambda t: (t[0] or 0, t[1] or 0))
    assert [(r["conv_id"], r["role"], r["text"]) for r in read] == [(c, r or "", t or "") for c, _, r, t in expected]
    assert {r["text"] for r in read if r["loss"]} == {"yes", "early"}
    text = "".join(s["text"] for r in formatted.where("conv_id = 1").orderBy("position").collect() for s in r["segments"])
    assert text.count("<|end|>") == 3 and text.count("<|") == 6
    digest = {r["conv_id"]: r for r in chat.conversation_digests(df).collect()}
    assert digest[1]["in_order"] and not digest[2]["in_order"] and not digest[3]["in_order"]
    assert digest[1]["loss_sha256"] == hashlib.sha256(b"yes").hexdigest() and digest[1]["formatted_chars"] == len(text)
    assert chat.conversation_digests(df.limit(0)).count() == 0
