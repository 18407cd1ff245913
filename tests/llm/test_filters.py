"""Secrets, languages, toxicity and leaked test items on texts made up for the tests."""

import hashlib
import random
import re

import pandas as pd
import pytest

from keyflow.llm import contamination, language, secrets, toxicity

# Made up: names, separators and characters that build real-looking and broken credentials.
PARTS = ["token", "secret", "api_key", "APIKEY", "passwd", ":", "=", " ", '"', "abc", "0123456789ab", "AKIA", "ABCDEFG0123456", "deadbeef", "\n", "é", ","]
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def spans(text):
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(found, key=lambda s: s[1])


def test_secret_spans_equal_separate_searches(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(5000)]
    texts.append(", ".join(texts))
    df = spark.createDataFrame(pd.DataFrame({"text": texts, "found": ""}))
    rows = df.select("text", secrets.secret_spans("text").alias("spans"), secrets.without_secrets("text").alias("masked")).collect()
    for r in rows:
        assert [tuple(s) for s in r["spans"]] == spans(r["text"])
        assert r["spans"] or r["masked"] == r["text"]
    assert sum(bool(r["spans"]) for r in rows) > 100
    nothing = spark.createDataFrame([(None,)], "text string").select(secrets.secret_spans("text"), secrets.without_secrets("text")).first()
    assert tuple(nothing) == ([], None)


def test_secrets_of_a_documents_table(spark, scratch):
    # Made-up credentials of every kind.
    texts = ["token=abcdefghijkl AKIAABCDEFG01234567 x", "deadbeefdeadbeef deadbeefdeadbeef0", "é secret: 0123456789abcdef", "nothing", "", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = secrets.document_secrets(spark, scratch).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    for r in rows:
        expected = spans(texts[r["doc_id"]] or "")
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in expected)
        assert [r[f"n_{k}"] for k in ("assign", "access", "hex")] == [sum(s[0] == k for s in expected) for k in ("assign", "access", "hex")]
        assert (r["spans"], r["base_sha256"]) == (listed, hashlib.sha256(listed.encode()).hexdigest())


SYLLABLES = {"xa": ["tion", "the", "ing", "ou"], "xb": ["keit", "sch", "ung", "zu"], "xc": ["eau", "ré", "qui", "eux"]}


def invented(rng, lang, words=80):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=2)) for _ in range(words))


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, invented(rng, lang), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 80)]
    odd = [(900, None, "xa", None), (901, "12 34!", None, "x"), (902, invented(rng, "xb", 9000), None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    network = language.learned_network(docs.where("doc_id < 180"))
    found = {r["doc_id"]: r["p"] for r in docs.select("doc_id", language.predicted_language("text", network).alias("p")).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang, _ in rows[180:]) >= 0.98 * 60
    assert found[900]["lang_pred"] == found[901]["lang_pred"] == "und" and found[902]["lang_pred"] == "xb"
    untaught = language.learned_network(docs.where("lang IS NULL"))
    assert docs.select(language.predicted_language("text", untaught)["lang_pred"].alias("p")).distinct().collect() == [("und",)]


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(3)
    insults = ["zorgnak", "blivvert", "quazzle"]  # made up, standing for insults
    rows = []
    for i in range(600):
        toxic = int(i % 4 == 0)
        words = invented(rng, "xa", 60).split() + rng.choices(insults, k=3) * toxic
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows if i < 450] + [(900, None)], "doc_id long, toxic int")
    model = toxicity.learned_model(docs, labels)
    score = {r[0]: r[1] for r in docs.select("doc_id", toxicity.toxicity_score("text", model)).collect()}
    assert all(0 <= s <= 1 for s in score.values()) and score[900] == score[901]
    right = [(score[i] >= toxicity.THRESHOLD) == bool(t) for i, _, t in rows[450:]]
    assert sum(right) >= 0.97 * len(right)
    assert toxicity.learned_model(docs, labels.limit(0)).offset < 0


@pytest.fixture(scope="module")
def index(spark):
    rng = random.Random(4)
    items = [(i, invented(rng, "xb", 12), invented(rng, "xb", rng.choice([3, 90]))) for i in range(40)]
    frame = spark.createDataFrame([*items, items[0], (None, "a", "b"), (77, None, None)], "item_id long, question string, answer string")
    return items, contamination.index_of(frame)


def test_retrieval_finds_all_above_the_threshold(index):
    rng = random.Random(5)
    _, index = index
    for _ in range(300):
        query = rng.sample(range(len(index.terms)), rng.randint(1, len(index.terms)))
        scores: dict[int, float] = {}
        for t in query:
            for entry, share in index.postings[t]:
                scores[entry] = scores.get(entry, 0) + share
        assert [e for e, _ in contamination.retrieve(index, query, 0.4)] == sorted(e for e, s in scores.items() if s >= 0.4)


def test_leaked_items(index, spark):
    rng = random.Random(6)
    items, index = index
    clean = [(i, invented(rng, "xb", 400)) for i in range(30)]
    leaks = [(100 + i, f"{invented(rng, 'xa', 150)} {q.upper()}, {a}! {invented(rng, 'xa', 150)}") for i, q, a in items]
    half = [(200, items[1][1])]
    docs = spark.createDataFrame([*clean, *leaks, *half, (300, None), (301, "")], "doc_id long, text string")
    rows = docs.select("doc_id", contamination.item_matches("text", index).alias("m")).collect()
    assert {(r["doc_id"], m["item_id"]) for r in rows for m in r["m"]} == {(100 + i, i) for i, _, _ in items}


def test_partial_copies_of_items_without_an_answer(spark, monkeypatch):
    monkeypatch.setattr(contamination, "INDEXED", 8)  # several indexes
    rng = random.Random(7)
    items = [(i, invented(rng, "xb", n)) for i, n in enumerate([5, 12, 30, 59, 64, 65, 130, 200] * 3)]
    docs, expected = [], set()
    for i, text in items:
        words = text.split()
        size = contamination.shortest_copy(len(words))
        assert size <= 0.6 * len(words) + 2
        for k, at in enumerate([0, (len(words) - size) // 2, len(words) - size]):
            docs.append((10 * i + k, f"{invented(rng, 'xa', 90)} {' '.join(words[at : at + size])} {invented(rng, 'xa', 90)}", 1.0))
            expected.add((10 * i + k, i))
        docs.append((10 * i + 5, " ".join(words[: len(words) // 3]) + invented(rng, "xa", 90), 1.0))
    docs += [(900, None, 1.0), (901, "", None)]
    docs = spark.createDataFrame(docs, "doc_id int, text string, score double")
    benchmark = spark.createDataFrame([(*i, 0) for i in items + items[:2]] + [(None, "a b c", 0), (800, None, 0)], "item_id long, text string, doc_id int")
    found = contamination.item_leaks(docs, contamination.as_questions(benchmark))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected
    assert contamination.item_leaks(docs, contamination.as_questions(benchmark).limit(0)).count() == 0
    assert contamination.item_leaks(docs.limit(0), contamination.as_questions(benchmark)).count() == 0
