"""Jobs over the text topic: tokens, routing, word counts, windows and changelogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow import config
from keyflow.functions.codec import encode_long
from keyflow.functions.sketches import distinct_estimate
from keyflow.functions.render import kv_line
from keyflow.functions.text import initial
from keyflow.operators import text as T
from keyflow.operators import windows as W
from keyflow.plans import sql_parts as S
from keyflow.sources.sinks import publish, tap
from keyflow.sources.topics import distinct_records, read_table

# Substrings of the filtering job, and the ordered branches of the routing job.
FILTER_SUBSTRINGS = ["estruturas", "dados"]
ROUTE_BRANCHES = [("kafka", "kafka"), ("ED", "ED")]
TOP_K = 20
HEAVY_SHARE = 0.001


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_records(read_table(spark, tables_dir, "line_records"))


def split_lines_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Case-kept tokens of every record: partition, offset, pos, key, token."""
    return T.tokens(_lines(spark, tables_dir)).select("partition", "offset", "pos", "key", "token")


SPLIT_LINES_SQL = f"WITH {S.TOKENS} SELECT \"partition\", \"offset\", pos, key, token FROM toks"


def lower_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased tokens with position and record time: the input of every count."""
    return T.lower_tokens(_lines(spark, tables_dir))


LOWER_TOKENS_SQL = f"WITH {S.WORDS} SELECT \"partition\", \"offset\", pos, key, \"timestamp\", word FROM words"


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time count of each lower-cased word, the empty token included."""
    return T.count_words(T.lower_tokens(_lines(spark, tables_dir)))


WORD_COUNT_SQL = f"WITH {S.WORDS} SELECT word, count(*) AS count FROM words GROUP BY word"


def word_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every token occurrence, its word's count after it in (time, partition, offset, pos) order."""
    words = T.lower_tokens(_lines(spark, tables_dir)).select("partition", "offset", "pos", "timestamp", "word")
    return T.running_counts(words, keys=["word"]).select("partition", "offset", "pos", "word", "count")


WORD_COUNT_CHANGELOG_SQL = (
    f"WITH {S.WORDS} SELECT \"partition\", \"offset\", pos, word, "
    "row_number() OVER (PARTITION BY word ORDER BY \"timestamp\", \"partition\", \"offset\", pos) AS count FROM words"
)


def initial_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count of non-empty lower-cased tokens by first character."""
    return T.count_initials(T.lower_tokens(_lines(spark, tables_dir)))


INITIAL_COUNT_SQL = (
    f"WITH {S.WORDS} SELECT left(word, 1) AS initial, count(*) AS count FROM words WHERE word <> '' GROUP BY 1"
)


def initial_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every non-empty token, its initial's running count in occurrence order."""
    words = T.lower_tokens(_lines(spark, tables_dir)).where(F.col("word") != "")
    staged = words.select("partition", "offset", "pos", "timestamp", initial(F.col("word")).alias("initial"))
    return T.running_counts(staged, keys=["initial"]).select("partition", "offset", "pos", "initial", "count")


INITIAL_COUNT_CHANGELOG_SQL = (
    f"WITH {S.WORDS} SELECT \"partition\", \"offset\", pos, left(word, 1) AS initial, "
    "row_number() OVER (PARTITION BY left(word, 1) ORDER BY \"timestamp\", \"partition\", \"offset\", pos) AS count "
    "FROM words WHERE word <> ''"
)


def filter_tokens_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens containing 'estruturas' or 'dados', case-sensitively."""
    return T.filter_tokens(_lines(spark, tables_dir), FILTER_SUBSTRINGS)


FILTER_TOKENS_SQL = (
    f"WITH {S.TOKENS} SELECT \"partition\", \"offset\", pos, key, token FROM toks "
    "WHERE contains(token, 'estruturas') OR contains(token, 'dados')"
)


def route_tokens_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens routed to Branch-kafka, else Branch-ED; the rest dropped."""
    return T.route_tokens(_lines(spark, tables_dir), ROUTE_BRANCHES)


ROUTE_TOKENS_SQL = (
    f"WITH {S.TOKENS} SELECT \"partition\", \"offset\", pos, key, token, "
    "CASE WHEN contains(token, 'kafka') THEN 'Branch-kafka' ELSE 'Branch-ED' END AS branch FROM toks "
    "WHERE contains(token, 'kafka') OR contains(token, 'ED')"
)


def top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent non-empty words; ties by word."""
    counts = T.count_words(T.lower_tokens(_lines(spark, tables_dir)).where(F.col("word") != ""))
    return T.top_words(counts, TOP_K)


TOP_WORDS_SQL = (
    f"WITH {S.WORDS}, c AS (SELECT word, count(*) AS count FROM words WHERE word <> '' GROUP BY word) "
    "SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count FROM c "
    "ORDER BY count DESC, word LIMIT 20"
)


def heavy_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words making up at least 0.1% of all tokens, with their counts."""
    return T.heavy_hitters(T.count_words(T.lower_tokens(_lines(spark, tables_dir))), HEAVY_SHARE)


HEAVY_WORDS_SQL = (
    f"WITH {S.WORDS}, c AS (SELECT word, count(*) AS count FROM words GROUP BY word) "
    "SELECT word, CAST(count AS DOUBLE) AS count_estimate FROM c "
    "WHERE count * 1000 >= (SELECT sum(count) FROM c)"
)


def tap_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record rendered as key:value, written to a text sink; records pass on."""
    lines = _lines(spark, tables_dir).select(
        "partition", "offset", kv_line(F.col("key"), F.col("value")).alias("line")
    )
    return tap(lines, F.col("line"), config.run_folder(spark, "tap_lines") + "/lines")


TAP_LINES_SQL = (
    f"WITH {S.DISTINCT_LINES} SELECT \"partition\", \"offset\", "
    "coalesce(key, 'null') || ':' || coalesce(value, 'null') AS line FROM rec"
)


def encode_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts as (word, 8-byte big-endian count) records in a compacted topic folder."""
    counts = T.count_words(T.lower_tokens(_lines(spark, tables_dir)))
    records = counts.select(F.col("word").alias("key"), encode_long(F.col("count")).alias("value"))
    out = publish(records, config.run_folder(spark, "encode_counts") + "/topic", mode="overwrite")
    return spark.read.parquet(out.path)


ENCODE_COUNTS_SQL = (
    f"WITH {S.WORDS}, c AS (SELECT word, count(*) AS n FROM words GROUP BY word) "
    "SELECT word AS key, unhex(lpad(hex(n), 16, '0')) AS value FROM c"
)


def tumbling_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per 5-second window of record time; nothing dropped as late."""
    return W.tumbling_counts(T.lower_tokens(_lines(spark, tables_dir)))


TUMBLING_COUNT_SQL = (
    f"WITH {S.WORDS} SELECT to_timestamp((epoch_ms(\"timestamp\") // 5000) * 5) AS window_start, "
    "to_timestamp((epoch_ms(\"timestamp\") // 5000) * 5 + 5) AS window_end, word, count(*) AS count "
    "FROM words GROUP BY 1, 2, 3"
)


def late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records a no-grace 5-second window drops, with the stream time that closed their window."""
    return W.late_records(_lines(spark, tables_dir))


LATE_LINES_SQL = (
    f"WITH {S.STREAM_TIME} SELECT \"partition\", \"offset\", \"timestamp\", window_end, stream_time "
    "FROM timed WHERE window_end <= stream_time"
)


def windowed_word_count_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words per 5-second window over the records a no-grace window keeps."""
    return W.tumbling_counts(W.on_time_words(_lines(spark, tables_dir)))


_KEPT_WORDS = (
    f"{S.STREAM_TIME}, karr AS (SELECT \"partition\", \"offset\", \"timestamp\", "
    + S._SPLIT
    + f" AS a FROM (SELECT *, {S.LOWERED} AS v FROM kept)), "
    "kwords AS (SELECT \"partition\", \"offset\", \"timestamp\", generate_subscripts(a, 1) - 1 AS pos, "
    "unnest(a) AS word FROM karr)"
)

WINDOWED_WORD_COUNT_SQL = (
    f"WITH {_KEPT_WORDS} SELECT to_timestamp((epoch_ms(\"timestamp\") // 5000) * 5) AS window_start, "
    "to_timestamp((epoch_ms(\"timestamp\") // 5000) * 5 + 5) AS window_end, word, count(*) AS count "
    "FROM kwords GROUP BY 1, 2, 3"
)


def window_count_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every kept token, its (window, word) running count in occurrence order."""
    return W.window_changelog(W.on_time_words(_lines(spark, tables_dir)))


WINDOW_COUNT_CHANGELOG_SQL = (
    f"WITH {_KEPT_WORDS} SELECT \"partition\", \"offset\", pos, "
    "to_timestamp((epoch_ms(\"timestamp\") // 5000) * 5) AS window_start, word, "
    "row_number() OVER (PARTITION BY epoch_ms(\"timestamp\") // 5000, word "
    "ORDER BY \"timestamp\", \"partition\", \"offset\", pos) AS count FROM kwords"
)


def approx_distinct_words_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per 5-second window.

    Copies cannot change a distinct count, so the landing is read as it is.
    """
    words = T.lower_tokens(read_table(spark, tables_dir, "line_records"))
    return words.groupBy(F.window("timestamp", config.WINDOW).start.alias("window_start")).agg(
        distinct_estimate(F.col("word")).alias("words_estimate")
    )


APPROX_DISTINCT_WORDS_PER_WINDOW_SQL = (
    f"WITH {S.WORDS} SELECT to_timestamp((epoch_ms(\"timestamp\") // 5000) * 5) AS window_start, "
    "CAST(count(DISTINCT word) AS DOUBLE) AS words_estimate FROM words GROUP BY 1"
)


FEED_OUTPUT_TOPICS_SQL = (
    f"WITH {S.TOKENS} SELECT 'streams-pipe-output' AS topic, \"partition\", \"offset\", 0::INT AS pos, key, value FROM rec "
    'UNION ALL SELECT t.topic, "partition", "offset", pos::INT, key, token FROM toks, (VALUES '
    "('streams-linesplit-output', ''), ('streams-linesplitfilter-output', 'estruturas|dados'), ('kafka-topic', 'kafka'), ('ed-topic', 'ED')"
    ") t(topic, pattern) WHERE regexp_matches(token, t.pattern) AND NOT (t.topic = 'ed-topic' AND contains(token, 'kafka'))"
)
