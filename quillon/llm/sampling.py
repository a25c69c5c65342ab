"""Bounded samples of labelled rows, on which the classifiers are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def per_label(rows: DataFrame, label: str, most: int, seed: int = 0) -> tuple[DataFrame, dict]:
    """About ``most`` rows of each label, or all where there are fewer, and the number of rows
    of each label. Rows with a null label are left out."""
    rows = rows.where(F.col(label).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    return rows.sampleBy(label, {k: min(1.0, most / n) for k, n in counts.items()}, seed), counts


def labelled_texts(
    documents: DataFrame, labels: DataFrame, label: str, most: int, id_column: str = "doc_id", text: str = "text"
) -> tuple[DataFrame, dict]:
    """(label, text) of about ``most`` labelled documents for each label, and the number of rows
    that the labels have of each. The ids sent to all executors are no more than that sample."""
    sample, counts = per_label(labels.select(F.col(id_column).alias("__id"), F.col(label).cast("long").alias("label")), "label", most)
    texts = documents.select(F.col(id_column).alias("__id"), F.col(text).alias("text"))
    return texts.join(F.broadcast(sample), "__id").select("label", "text").checkpoint(), counts
