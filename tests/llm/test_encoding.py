"""Token ids, counts, packing and storage against the tokenizers library on whole texts."""

import math
import random
import zlib
from array import array

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyflow.llm import packing, token_counts, token_store
from keyflow.llm.encoding import SPACED, WORDS, ChunkEncoder
from keyflow.llm.tables import tokenizer_text

_whole: dict[str, Tokenizer] = {}
_chunked: dict[str, ChunkEncoder] = {}
FILES = {WORDS: "word_bpe_49k.json", SPACED: "byte_bpe_50k.json"}
# Made up: white space in odd places, strings that look like special tokens, letters that change when lower-cased.
TEXTS = ["", None, " ", "a  b\n \nc", "x  <|endoftext|>  y", "I'm, we'll! don't", "İstanbul ΣΑΣ été ½ ²", "one two " * 3000, "the same", "the same"]
ROWS = "doc_id long, text string, length int, n_tokens string"


def ids(kind, text):
    if kind not in _whole:
        _whole[kind] = Tokenizer.from_str(tokenizer_text(FILES[kind]))
    return _whole[kind].encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 3, t, None, "other") for i, t in enumerate(TEXTS)], ROWS)


@pytest.mark.parametrize("kind", [WORDS, SPACED])
@settings(deadline=None)
@given(st.text(alphabet="ab1 '\n\t.,\xa0\x1cé<|é", max_size=40))
def test_chunks_encode_like_whole_texts(kind, text):
    if kind not in _chunked:
        _chunked[kind] = ChunkEncoder(tokenizer_text(FILES[kind]), kind)
    assert _chunked[kind].encode(text) == array("I", ids(kind, text)).tobytes()


@pytest.mark.parametrize("kind", [WORDS, SPACED])
def test_every_letter_before_punctuation(kind):
    encoder = ChunkEncoder(tokenizer_text(FILES[kind]), kind)
    letters = [c for c in map(chr, range(0x80, 0x3000)) if c.isalpha()]
    texts = [f"x{c}! {c}. a{c}'s" for c in letters]
    assert list(map(encoder.encode, texts)) == [array("I", ids(kind, t)).tobytes() for t in texts]


@pytest.mark.parametrize("kind", [WORDS, SPACED])
def test_long_chunks_are_not_remembered(kind):
    encoder = ChunkEncoder(tokenizer_text(FILES[kind]), kind)
    rng = random.Random(1)
    texts = ["".join(rng.choices("字词句文", k=500)) + "!" for _ in range(200)]  # made up: a script without spaces
    assert list(map(encoder.encode, texts)) == [array("I", ids(kind, t)).tobytes() for t in texts]
    encoder.encode("a")
    assert sum(map(len, encoder._known)) < 2000


def test_new_chunks_behind_spaces_are_encoded_as_one_text():
    encoder = ChunkEncoder(tokenizer_text(FILES[SPACED]), SPACED)
    each, apart = encoder._encode_each, []
    encoder._encode_each = lambda chunks: apart.extend(chunks) or each(chunks)
    text = "one two three*** é4's  (five) 字词"
    assert encoder.encode(text) == array("I", ids(SPACED, text)).tobytes()
    assert not [c for c in apart if c.startswith(" ") and c.strip()]


def test_counts(docs):
    rows = token_counts.count_tokens(docs, tokenizer_text(FILES[WORDS]), limit=3).collect()
    expected = [(i * 3, len((t or "").encode()), n := len(ids(WORDS, t)), n > 3) for i, t in enumerate(TEXTS)]
    assert sorted(map(tuple, rows)) == expected


@pytest.mark.parametrize("seed", range(20))
def test_plan_fills_sequences_without_gaps(seed):
    rng = random.Random(seed)
    capacity = rng.choice([5, 10, 100])
    histogram = {rng.randint(1, capacity): rng.randint(1, 50) for _ in range(10)}
    sequences: dict[int, list] = {}
    slots = packing.plan_slots(histogram, capacity)
    for length, count in histogram.items():
        for rank in range(count):
            s = max(s for s in slots if s.length == length and s.rank <= rank)
            i = rank - s.rank
            sequences.setdefault(s.sequence + i // s.each, []).append((s.offset + i % s.each * length, length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity


def test_packing_keeps_every_id(docs):
    rows = packing.pack(docs, tokenizer_text(FILES[WORDS]), end_id=1, capacity=100).collect()
    whole = {i * 3: [*ids(WORDS, t), 1] for i, t in enumerate(TEXTS)}
    assert len(rows) == sum(math.ceil(len(x) / 100) for x in whole.values())
    for r in rows:
        part = whole[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["start"] == 100 * r["piece"] and r["ids_crc32"] == zlib.crc32(array("I", part).tobytes())
    total = sum(r["length"] for r in rows)
    assert len({r["sequence_id"] for r in rows}) <= math.ceil(total / 100) + 1


def test_groups_are_packed_apart(spark):
    rows = [(i, "a b c " * (i % 7), (None, "", "x", "y")[i % 4]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    packed = packing.pack(docs, tokenizer_text(FILES[WORDS]), end_id=1, capacity=50, by="lang").collect()
    assert sorted((r["doc_id"], r["lang"]) for r in packed) == [(i, lang) for i, _, lang in rows]
    sequences: dict[int, list] = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"], r["lang"]))
    for places in sequences.values():
        places.sort(key=lambda p: p[0])
        assert len({lang for *_, lang in places}) == 1 and sum(length for _, length, _ in places) <= 50
        assert [offset for offset, *_ in places] == [sum(p[1] for p in places[:k]) for k in range(len(places))]


def test_store_round_trip(spark, docs, scratch):
    path = f"{scratch}/ids"
    token_store.write_token_ids(docs, path, tokenizer_text(FILES[SPACED]), end_id=2)
    stored = token_store.read_token_ids(spark, path)
    before = 0
    for row, (i, text) in zip(stored.orderBy("doc_id").collect(), enumerate(TEXTS), strict=True):
        expected = [*ids(SPACED, text), 2]
        assert (row["doc_id"], row["start"], row["n_tokens"], row["token_ids"]) == (3 * i, before, len(expected), expected)
        before += len(expected)
    plan = stored.where("doc_id = 6")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,6)" in plan
    checked = token_store.with_checksum(stored).where("doc_id = 15").first()
    assert checked["ids_crc32"] == zlib.crc32(array("I", [*ids(SPACED, TEXTS[5]), 2]).tobytes())


def test_empty_table(docs, spark, scratch):
    none = docs.limit(0)
    assert packing.pack(none, tokenizer_text(FILES[WORDS]), 1, 100).count() == 0
    assert token_counts.count_tokens(none, tokenizer_text(FILES[WORDS]), 5).count() == 0
    token_store.write_token_ids(none, f"{scratch}/none", tokenizer_text(FILES[SPACED]), 2)
    assert token_store.read_token_ids(spark, f"{scratch}/none").count() == 0
