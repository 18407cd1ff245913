"""Entity payloads and per-entity movement.

Payloads are decoded strictly (see functions.codec.EntityJson). Entities are
grouped by the id inside the payload, not the record key, and ordered by
(timestamp, partition, offset). Per-entity scans use time buckets, so one
very active entity is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow import config
from keyflow.functions.codec import STUDENT_FIELDS, STUDENT_JSON, EntityJson, encode_json
from keyflow.functions.geo import planar_distance
from keyflow.functions.render import five_decimals
from keyflow.operators.ordered import offset_bucket, previous_values, running_aggregates, time_bucket

ENTITY_ORDER = ["timestamp", "partition", "offset"]


def classify(records: DataFrame, codec: EntityJson = STUDENT_JSON) -> DataFrame:
    """Records with is_null and reason (null when decodable) added, payload parsed once.

    The parsed payload stays in hidden columns for `decoded`, `quarantine`
    and `strict`, which select from them.
    """
    parsed = codec.parse(records)
    return parsed.withColumn("is_null", codec.is_null_entity(F.col("value"))).withColumn(
        "reason", codec.reason(F.col("value"))
    )


def _rows_where(df: DataFrame, keep: Column, cols: list[Column], otherwise: Column | None = None) -> DataFrame:
    """Rows of `df` where `keep` holds, as `cols`.

    A plain filter on a derived column is pushed below the projection that
    derives it, and the optimizer then repeats the payload parse inside the
    filter. Emitting a one-row or empty array and inlining it is a boundary
    no predicate crosses, so each payload is parsed exactly once.
    """
    rows = F.array(F.struct(*cols))
    empty = F.filter(rows, lambda _: F.lit(False))
    chosen = F.when(keep, rows).otherwise(empty if otherwise is None else otherwise)
    return df.select(F.inline(chosen))


def _decoded_columns(codec: EntityJson) -> list[Column]:
    return [
        F.col("partition"),
        F.col("offset"),
        F.col("key"),
        F.col("timestamp"),
        F.col("is_null"),
        *[F.when(~F.col("is_null"), f).alias(n) for f, n in zip(codec.fields(), codec.order)],
    ]


def decoded(classified: DataFrame, codec: EntityJson = STUDENT_JSON) -> DataFrame:
    """Decodable and null-entity records as typed rows; fields are null when is_null."""
    return _rows_where(classified, F.col("reason").isNull(), _decoded_columns(codec))


def sorted_out(classified: DataFrame, codec: EntityJson = STUDENT_JSON) -> DataFrame:
    """Every record once, as typed fields or a reason, with status 'ok' or 'bad'.

    Written partitioned by status, one pass yields both the decoded table
    (status=ok) and the quarantine table (status=bad) from a single parse.
    """
    cols = _decoded_columns(codec) + [
        F.col("reason"),
        F.when(F.col("reason").isNull(), F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
    ]
    return _rows_where(classified, F.lit(True), cols)


def quarantine(classified: DataFrame) -> DataFrame:
    """(partition, offset, key, reason) of every record that cannot be decoded."""
    cols = [F.col("partition"), F.col("offset"), F.col("key"), F.col("reason")]
    return _rows_where(classified, F.col("reason").isNotNull(), cols)


REPAIRABLE = ["not_object", "unknown_field", "wrong_type"]


def repaired(classified: DataFrame, codec: EntityJson = STUDENT_JSON) -> DataFrame:
    """Every undecodable record with its payload, `fault` and, once mended, its fields.

    `is_repaired` tells the records that decode to an entity with an id; the
    fields of the others are null.
    """
    mended = F.when(F.col("reason").isin(REPAIRABLE), codec.mended())
    kept = [F.col(c) for c in ("partition", "offset", "key", "timestamp")]
    bad = _rows_where(classified, F.col("reason").isNotNull(), [*kept, F.col("reason").alias("fault"), F.col("value").alias("payload"), mended.alias("value")])
    again = classify(bad, codec)
    fields = dict(zip(codec.order, codec.fields()))
    good = F.col("value").isNotNull() & F.col("reason").isNull() & ~F.col("is_null") & fields["id"].isNotNull()
    return _rows_where(again, F.lit(True), [*kept, F.col("fault"), F.col("payload"), good.alias("is_repaired"), *[F.when(good, f).alias(n) for n, f in fields.items()]])


def strict(classified: DataFrame, codec: EntityJson = STUDENT_JSON) -> DataFrame:
    """Decoded rows, failing the job on the first record that cannot be decoded."""
    failure = F.raise_error(
        F.concat(
            F.lit("undecodable payload at partition "),
            F.col("partition").cast("string"),
            F.lit(" offset "),
            F.col("offset").cast("string"),
            F.lit(": "),
            F.col("reason"),
        )
    )
    return _rows_where(classified, F.col("reason").isNull(), _decoded_columns(codec), otherwise=failure)


def entities(decoded_rows: DataFrame) -> DataFrame:
    """Non-null entities with a non-null id."""
    return decoded_rows.where(~F.col("is_null") & F.col("id").isNotNull())


def latest_state(ents: DataFrame) -> DataFrame:
    """The last entity per id in (timestamp, partition, offset) order, with its position.

    One max over a struct led by the order: a partial aggregate, so a hot id
    costs no more than any other.
    """
    others = [c for c in STUDENT_FIELDS if c != "id"]
    last = ents.groupBy("id").agg(F.max(F.struct(*ENTITY_ORDER, *others)).alias("s"))
    return last.select("id", *[F.col(f"s.{c}").alias(c) for c in others], "s.partition", "s.offset")


def movements(ents: DataFrame, bucket_ms: int = config.TIME_BUCKET_MS) -> DataFrame:
    """Every entity with `distance` from the previous entity of its id (null for the first)."""
    with_prev = previous_values(
        ents.select("id", "partition", "offset", "timestamp", "latitude", "longitude"),
        keys=["id"],
        order=ENTITY_ORDER,
        bucket=time_bucket("timestamp", bucket_ms),
        values=["latitude", "longitude"],
    )
    return with_prev.withColumn(
        "distance",
        planar_distance(F.col("prev.latitude"), F.col("prev.longitude"), F.col("latitude"), F.col("longitude")),
    ).drop("prev")


def movement_lines(moved: DataFrame) -> DataFrame:
    """Movements as 'Student <id> moved <distance with five decimals>' lines."""
    return moved.where(F.col("distance").isNotNull()).select(
        "partition",
        "offset",
        "id",
        "distance",
        F.concat(F.lit("Student "), F.col("id"), F.lit(" moved "), five_decimals(F.col("distance"))).alias("line"),
    )


def distance_totals(moved: DataFrame) -> DataFrame:
    """(id, updates, total_distance, max_distance) per id."""
    return moved.groupBy("id").agg(
        F.count(F.lit(1)).alias("updates"),
        F.coalesce(F.sum("distance"), F.lit(0.0)).alias("total_distance"),
        F.max("distance").alias("max_distance"),
    )


def accumulate(
    roster: DataFrame,
    steps: DataFrame,
    seq_width: int = config.SEQ_BUCKET,
    carry: Sequence[str] = (),
) -> DataFrame:
    """(id, seq, latitude, longitude): the start point plus all displacements up to each step.

    Copies of a step share (id, seq) and count once; steps of unknown ids are
    dropped. `carry` names roster columns to keep beside each position.
    """
    distinct_steps = steps.dropDuplicates(["id", "seq"]).select("id", "seq", "dlat", "dlon")
    start = roster.select("id", *carry, F.col("latitude").alias("lat0"), F.col("longitude").alias("lon0"))
    known = distinct_steps.join(start, "id")
    summed = running_aggregates(
        known,
        keys=["id"],
        order=["seq"],
        bucket=offset_bucket("seq", seq_width),
        aggs={"sum_dlat": ("sum", F.col("dlat")), "sum_dlon": ("sum", F.col("dlon"))},
    )
    return summed.select(
        "id",
        "seq",
        *carry,
        (F.col("lat0") + F.col("sum_dlat")).alias("latitude"),
        (F.col("lon0") + F.col("sum_dlon")).alias("longitude"),
    )


def entity_json(df: DataFrame) -> DataFrame:
    """(key = id, value = JSON entity) with null fields written as null."""
    return df.select(F.col("id").alias("key"), encode_json([F.col(c) for c in STUDENT_FIELDS]).alias("value"))
