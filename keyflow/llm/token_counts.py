"""Token counts of whole texts without materialising their ids.

Pieces are counted once per distinct pre-token (a run between white space,
which no piece crosses); a document's count is the sum over its pre-token
frequencies of frequency times pieces. The lookup of pre-tokens runs inside
the task that reads the document, so nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.encoding import WORDS, encoder
from keyflow.llm.tables import read_table, tokenizer_text

ID_BYTES = 4


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int, chunks: str = WORDS) -> DataFrame:
    """Per row of `docs` (doc_id, text): its bytes, its tokens and whether they exceed `limit`.

    A null text counts as empty. Rows are kept as they are: repeated ids give
    repeated rows, a null id stays null. Other columns are dropped.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(tokenizer_json, chunks)
        for batch in batches:
            counts = []
            for text in batch.column("text"):
                n = 0
                for pre_tokens in pieces.chunks(text.as_py()):
                    frequencies = Counter(pre_tokens)
                    ids = pieces.learn(frequencies)
                    n += sum([len(ids[p]) * times for p, times in frequencies.items()])
                counts.append(n // ID_BYTES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    counted = rows.mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which exceed a context of 2048."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_text("word_bpe_49k.json"), limit=2048)
