"""Common table expressions shared by the reference SQL of the jobs (DuckDB dialect).

DuckDB lower-cases 'İ' to a plain 'i' where Java and Spark give 'i' plus a
combining dot above, so the reference SQL spells that out before lowering.
"""

# Distinct records of a landing: copies are equal in every column.
DISTINCT_LINES = "rec AS (SELECT DISTINCT * FROM line_records)"

# Split a text column `v` into tokens the way Java's split("\\W+") does.
_SPLIT = (
    "CASE WHEN v = '' OR regexp_matches(v, '^[^A-Za-z0-9_]+[A-Za-z0-9_]') "
    "THEN list_prepend('', regexp_extract_all(v, '[A-Za-z0-9_]+')) "
    "ELSE regexp_extract_all(v, '[A-Za-z0-9_]+') END"
)

LOWERED = "lower(replace(value, 'İ', 'i' || chr(775)))"

# Lower-cased tokens of distinct line records: partition, offset, key, timestamp, pos, word.
WORDS = (
    DISTINCT_LINES + ", "
    f"arr AS (SELECT \"partition\", \"offset\", key, \"timestamp\", {_SPLIT} AS a "
    f"FROM (SELECT *, {LOWERED} AS v FROM rec WHERE value IS NOT NULL)), "
    "words AS (SELECT \"partition\", \"offset\", key, \"timestamp\", "
    "generate_subscripts(a, 1) - 1 AS pos, unnest(a) AS word FROM arr)"
)

# Case-kept tokens of distinct line records: partition, offset, key, pos, token.
TOKENS = (
    DISTINCT_LINES + ", "
    f"arr AS (SELECT \"partition\", \"offset\", key, {_SPLIT} AS a "
    "FROM (SELECT *, value AS v FROM rec WHERE value IS NOT NULL)), "
    "toks AS (SELECT \"partition\", \"offset\", key, generate_subscripts(a, 1) - 1 AS pos, unnest(a) AS token FROM arr)"
)

# Token-bearing distinct line records with their per-partition stream time and window end.
STREAM_TIME = (
    DISTINCT_LINES + ", "
    "bearing AS (SELECT * FROM rec WHERE value IS NOT NULL "
    f"AND ({LOWERED} = '' OR regexp_matches({LOWERED}, '[A-Za-z0-9_]'))), "
    "timed AS (SELECT *, max(\"timestamp\") OVER (PARTITION BY topic, \"partition\" ORDER BY \"offset\" "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_time, "
    "to_timestamp((epoch_ms(\"timestamp\") // 5000) * 5 + 5) AS window_end FROM bearing), "
    "kept AS (SELECT * FROM timed WHERE stream_time IS NULL OR window_end > stream_time)"
)

DISTINCT_LOCATIONS = "loc AS (SELECT DISTINCT * FROM location_updates)"
DISTINCT_TEMPERATURES = "tmp AS (SELECT DISTINCT * FROM temperature_updates)"

# Each keyed location record's rank from the latest (r = 1 is the current one).
CURRENT_LOCATIONS = (
    DISTINCT_LOCATIONS + ", "
    "ranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY \"offset\" DESC) AS r "
    "FROM loc WHERE key IS NOT NULL), "
    "cur AS (SELECT key, value FROM ranked WHERE r = 1 AND value IS NOT NULL)"
)

CURRENT_TEMPERATURES = (
    DISTINCT_TEMPERATURES + ", "
    "tranked AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY \"offset\" DESC) AS r "
    "FROM tmp WHERE key IS NOT NULL), "
    "tcur AS (SELECT key, value FROM tranked WHERE r = 1 AND value IS NOT NULL)"
)
