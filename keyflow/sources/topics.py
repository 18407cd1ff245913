"""Topic landings: fixed schemas, batch and streaming readers, distinct records.

A landing holds the record envelope of a message log. A record is identified
by (topic, partition, offset); a segment that landed twice leaves exact copies
that share that triple and are one record. Producer retries carry a new offset
and are separate records.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RECORD_ID = ["topic", "partition", "offset"]


def envelope(value_type: T.DataType = T.StringType()) -> T.StructType:
    """Schema of a landing: the column names of Spark's Kafka source."""
    return T.StructType(
        [
            T.StructField("key", T.StringType()),
            T.StructField("value", value_type),
            T.StructField("topic", T.StringType()),
            T.StructField("partition", T.IntegerType()),
            T.StructField("offset", T.LongType()),
            T.StructField("timestamp", T.TimestampType()),
        ]
    )


TEXT_RECORDS = envelope(T.StringType())
BINARY_RECORDS = envelope(T.BinaryType())

STUDENT_ROSTER = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("course", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)

DISPLACEMENT_STEPS = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("dlat", T.DoubleType()),
        T.StructField("dlon", T.DoubleType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

COMMITTED_OFFSETS = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

LANDING_BATCHES = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("batch", T.LongType()),
        T.StructField("end_offset", T.LongType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Landed tables and their schemas.
SCHEMAS = {
    "line_records": TEXT_RECORDS,
    "location_updates": TEXT_RECORDS,
    "temperature_updates": TEXT_RECORDS,
    "student_messages": BINARY_RECORDS,
    "student_roster": STUDENT_ROSTER,
    "displacement_steps": DISPLACEMENT_STEPS,
    "committed_offsets": COMMITTED_OFFSETS,
    "landing_batches": LANDING_BATCHES,
}

# The four topic landings.
TOPIC_TABLES = ["line_records", "location_updates", "temperature_updates", "student_messages"]


def table_path(tables_dir: str, name: str) -> str:
    """Path of a landed table: a `<name>.parquet` file or folder in `tables_dir`."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Bounded read of a landed table with its fixed schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_topic_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType = TEXT_RECORDS,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded read of a landing folder; new files become new micro-batches.

    `glob` selects file names inside `path` (a file source needs a folder).
    """
    reader = spark.readStream.schema(schema).format("parquet")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether `path`, on any file system Spark knows, is a folder; an error if there is nothing."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(found).isDirectory()


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, **kw) -> DataFrame:
    """A landed table of `tables_dir` read as a stream, with its fixed schema."""
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        return read_topic_stream(spark, path, SCHEMAS[name], **kw)
    return read_topic_stream(spark, tables_dir, SCHEMAS[name], glob=os.path.basename(path), **kw)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: copies share (topic, partition, offset) and are equal."""
    return records.dropDuplicates(RECORD_ID)
