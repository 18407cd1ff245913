"""Bounded samples of labelled texts for fitting classifiers on the driver."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

GRAINS = 1_000_000


def pick_by_label(labelled: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """About `per_label` rows of each label (all, where there are fewer), picked by a hash of `key`.

    The sample doesn't depend on how the table is partitioned.
    """
    labelled = labelled.where(F.col(label).isNotNull())
    sizes = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    grain = F.pmod(F.xxhash64(key), F.lit(GRAINS))
    picked = F.lit(False)
    for value, size in sizes.items():
        picked = picked | ((F.col(label) == F.lit(value)) & (grain < F.lit(int(min(1.0, per_label / size) * GRAINS))))
    return labelled.where(picked)


def sample_by_label(docs: DataFrame, label: str, per_label: int, max_chars: int, key: str = "doc_id") -> pd.DataFrame:
    """The texts of about `per_label` rows of each label: columns text and label.

    Of a text longer than `max_chars`, a stretch from its middle stands for
    it. Rows without text or label are left out. The driver holds at most
    about labels x per_label x max_chars characters.
    """
    return middles(pick_by_label(docs.where("text IS NOT NULL"), label, per_label, key), label, max_chars, key)


def middles(sample: DataFrame, label: str, max_chars: int, key: str = "doc_id") -> pd.DataFrame:
    """A sample's texts, cut to `max_chars` around their middle, with their labels, in a fixed order."""
    start = F.greatest(F.lit(1), ((F.char_length("text") - max_chars) / 2).cast("int"))
    texts = sample.where("text IS NOT NULL").select(key, F.substring("text", start, F.lit(max_chars)).alias("text"), F.col(label).alias("label"))
    return texts.toPandas().sort_values([key, "text"], ignore_index=True)[["text", "label"]]
