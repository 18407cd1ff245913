"""Reading corpus tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.config import run_folder

HELD_OUT_FOLD = 2
FOLDS = 4


# Rows handed to a Python worker at a time. Texts can be long, and Spark's default of 10,000 would
# have each worker hold tens to hundreds of megabytes.
BATCH_ROWS = 1000


def use_small_batches(spark: SparkSession) -> None:
    """Let the session hand texts to Python in batches of at most BATCH_ROWS rows."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= BATCH_ROWS:
        spark.conf.set(setting, str(BATCH_ROWS))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table `name` of `tables_dir`, on any file system Spark can read."""
    use_small_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, job: str) -> DataFrame:
    """Write `df` below the cluster's checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs a re-read, not a
    recomputation, and several readers share one computation.
    """
    spark = df.sparkSession
    use_small_batches(spark)
    path = run_folder(spark, job)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept from training: crc32 of its id, as text, falls in the held-out fold."""
    c = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    remainder = F.pmod(F.crc32(c.cast("string").cast("binary")), F.lit(FOLDS))
    return F.coalesce(remainder == HELD_OUT_FOLD, F.lit(False))


def tokenizer_text(file: str, folder: str | None = None) -> str:
    """The JSON text of tokenizer `file` in `folder` (default: the folder TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], file), encoding="utf-8") as f:
        return f.read()
