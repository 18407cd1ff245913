"""Corpus preparation: raw documents in, packed training sequences out.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.contamination import as_questions, indexes_of, item_matches
from keyflow.llm.language import UNKNOWN, learned_network, predicted_language
from keyflow.llm.near_duplicates import near_duplicates
from keyflow.llm.packing import pack
from keyflow.llm.secrets import without_secrets
from keyflow.llm.tables import read_table, saved, tokenizer_text, use_small_batches

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# The probability from which on a text's own language counts more than its label.
CLEAR = 0.9


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, and name the language of the others.

    A text that is clearly in one language gets that one, whatever its label
    says. Otherwise the label stays, and a missing one is filled in, as far as
    there are labelled documents to learn from.
    """
    use_small_batches(spark)
    written = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("_found", predicted_language("text", learned_network(docs)))
    language = F.nullif("_found.lang_pred", F.lit(UNKNOWN))
    clear = F.when(F.col("_found.score") >= CLEAR, language)
    return written.withColumn("lang", F.coalesce(clear, "lang", language)).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, one with the smallest id.

    Rows are told apart even if they share an id, so a row that landed twice
    stays once and different texts under one id don't drop each other. Rows
    without an id stay.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "pipeline_rows")
    named = rows.where(F.col("doc_id").isNotNull())
    groups = near_duplicates(named.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    members = saved(named.select("_row", "doc_id").join(groups, "_row"), "pipeline_groups")
    kept = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_row")).alias("kept")).select("kept._row")
    dropped = members.join(kept, "_row", "left_anti").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(*COLUMNS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, or most of one; a null text holds none."""
    for index in indexes_of(as_questions(read_table(spark, sf_dir, "benchmark"))):
        docs = docs.where(F.size(item_matches("text", index)) == 0)
    return docs.select(*COLUMNS)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets by a mask; every document stays."""
    masked = docs.withColumn("text", without_secrets("text"))
    return masked.withColumn("n_chars", F.coalesce(F.char_length("text").cast("long"), "n_chars")).select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into sequences of 4096 ids, each in one language."""
    return pack(docs, tokenizer_text("word_bpe_49k.json"), end_id=1, capacity=4096, by="lang")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
