import pytest
from pyspark.sql import functions as F

from keyflow.functions.text import split_words
from keyflow.operators import text as T
from keyflow.plans import text as plans
from tests import support
from tests.records import landing

# Text lines made up for the test, with the edge cases of Java's split("\\W+").
LINES = [
    (None, "Kafka kafka streams", 0, 0, 0),
    (None, "estruturas de dados ED", 0, 1, 1),
    (None, "kafkaED metadados.", 0, 2, 2),
    (None, " ação é boa", 0, 3, 3),
    (None, "", 0, 4, 4),
    (None, "!!!", 0, 5, 5),
]


def test_split_words_matches_java_split(spark):
    cases = {
        "a b.": ["a", "b"],
        " a b": ["", "a", "b"],
        "": [""],
        "!!!": [],
        "a_b-c9": ["a_b", "c9"],
        "Vitória": ["Vit", "ria"],
        "\ta\tb\t": ["", "a", "b"],
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "v string")
    got = {r.v: r.t for r in df.select("v", split_words(F.col("v")).alias("t")).collect()}
    for text, tokens in cases.items():
        assert got[text] == tokens, text
    assert got[None] is None


def test_lowering_comes_before_splitting(spark):
    # 'İ' lowers to 'i' plus a combining dot, which then separates words.
    df = landing(spark, [(None, "İstanbul", 0, 0, 0)])
    assert [r.word for r in T.lower_tokens(df).orderBy("pos").collect()] == ["i", "stanbul"]


def test_golden_tokens_filter_and_branches(spark):
    df = landing(spark, LINES)
    toks = {(r.offset, r.pos): r.token for r in T.tokens(df).collect()}
    assert [toks[(3, i)] for i in range(4)] == ["", "a", "o", "boa"]
    assert toks[(4, 0)] == "" and not any(o == 5 for o, _ in toks)
    kept = sorted(r.token for r in T.filter_tokens(df, plans.FILTER_SUBSTRINGS).collect())
    assert kept == ["dados", "estruturas", "metadados"]
    routed = {(r.token, r.branch) for r in T.route_tokens(df, plans.ROUTE_BRANCHES).collect()}
    assert routed == {("kafka", "Branch-kafka"), ("kafkaED", "Branch-kafka"), ("ED", "Branch-ED")}


def test_golden_counts(spark):
    words = T.lower_tokens(landing(spark, LINES))
    counts = {r.word: r["count"] for r in T.count_words(words).collect()}
    assert counts["kafka"] == 2 and counts[""] == 2 and sum(counts.values()) == 14
    initials = {r.initial: r["count"] for r in T.count_initials(words).collect()}
    assert initials == {"k": 3, "d": 2, "e": 2, "a": 1, "b": 1, "m": 1, "o": 1, "s": 1}
    changelog = T.running_counts(words.select("partition", "offset", "pos", "timestamp", "word"), keys=["word"])
    kafka = [r["count"] for r in changelog.where("word = 'kafka'").orderBy("offset", "pos").collect()]
    assert kafka == [1, 2]


JOBS = [
    ("split_lines_batch", "SPLIT_LINES_SQL"),
    ("lower_tokens", "LOWER_TOKENS_SQL"),
    ("word_counts", "WORD_COUNT_SQL"),
    ("word_count_changelog", "WORD_COUNT_CHANGELOG_SQL"),
    ("initial_counts", "INITIAL_COUNT_SQL"),
    ("initial_count_changelog", "INITIAL_COUNT_CHANGELOG_SQL"),
    ("filter_tokens_batch", "FILTER_TOKENS_SQL"),
    ("route_tokens_batch", "ROUTE_TOKENS_SQL"),
    ("top_words", "TOP_WORDS_SQL"),
    ("heavy_words", "HEAVY_WORDS_SQL"),
    ("tap_lines", "TAP_LINES_SQL"),
    ("encode_counts", "ENCODE_COUNTS_SQL"),
    ("tumbling_count", "TUMBLING_COUNT_SQL"),
    ("late_lines", "LATE_LINES_SQL"),
    ("windowed_word_count_batch", "WINDOWED_WORD_COUNT_SQL"),
    ("window_count_changelog", "WINDOW_COUNT_CHANGELOG_SQL"),
]


@pytest.mark.parametrize("job,sql", JOBS)
def test_text_jobs_match_reference_sql(spark, sf001, duck_sf001, job, sql):
    support.assert_same_rows(getattr(plans, job)(spark, sf001), duck_sf001, getattr(plans, sql))


@pytest.mark.parametrize("job,sql", JOBS[:6] + JOBS[12:])
def test_text_jobs_on_odd_tables(spark, odd, duck_odd, job, sql):
    support.assert_same_rows(getattr(plans, job)(spark, odd), duck_odd, getattr(plans, sql))


def test_distinct_words_estimate_within_bound(spark, sf001, duck_sf001):
    df = plans.approx_distinct_words_per_window(spark, sf001)
    support.assert_same_rows(df, duck_sf001, plans.APPROX_DISTINCT_WORDS_PER_WINDOW_SQL, rel=0.05)


def test_heavy_words_law(spark, sf001):
    counts = plans.word_counts(spark, sf001)
    total = counts.agg(F.sum("count")).first()[0]
    heavy = {r.word for r in plans.heavy_words(spark, sf001).collect()}
    assert heavy == {r.word for r in counts.where(F.col("count") * 1000 >= total).collect()}
