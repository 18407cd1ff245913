"""Stages of the corpus pipeline on small tables made up for the tests."""

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_unlabelled_documents_stay(spark, scratch):
    texts = ["some words", "слова", "𐐀", "12 34!", "", None]
    docs = spark.createDataFrame([(i, t, None, "x", 1) for i, t in enumerate(texts)], DOCS)
    rows = corpus_pipeline.identify_language(spark, docs, scratch).collect()
    assert sorted((r["doc_id"], r["text"], r["lang"]) for r in rows) == [(i, texts[i], None) for i in range(3)]


def test_near_copies_are_dropped_by_row(spark, scratch):
    first, second, third = ("a b c d e f g", "h i j k l m n", "o p q r s t u")
    texts = [(2, first), (1, first), (1, first), (5, second), (5, first), (7, third), (7, third), (None, first)]
    docs = spark.createDataFrame([(i, t, None, "x", 1) for i, t in texts], DOCS)
    rows = corpus_pipeline.drop_near_duplicates(spark, docs, scratch).collect()
    assert sorted((r["doc_id"] or 0, r["text"]) for r in rows) == [(0, first), (1, first), (5, second), (7, third)]


def test_sequences_hold_the_language_of_their_texts(spark, scratch, monkeypatch):
    monkeypatch.setattr(corpus_pipeline, "CLEAR", 0.7)  # a network that saw few texts is less sure
    english, german = "the cat and the dog of the house number", "der Hund und die Katze aus dem Haus Nummer"
    rows = [(i, f"{(english, german)[i % 2]} {i}", ("en", "de")[i % 2]) for i in range(200)]
    rows += [(300, english, None), (301, german, None), (303, english * 5, "de")]  # made up: two without a label, one held out with a wrong one
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], DOCS)
    found = corpus_pipeline.identify_language(spark, docs, scratch)
    packed = corpus_pipeline.pack_sequences(spark, found, scratch).collect()
    languages = {r["doc_id"]: r["lang"] for r in packed}
    assert languages == {i: "en" if text.startswith("the") else "de" for i, text, _ in rows}
    assert len({r["sequence_id"] for r in packed}) == len({(r["sequence_id"], r["lang"]) for r in packed}) >= 2
