"""Jobs over stored documents: holding back those with payment data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon import tables, workspace
from quillon.functions.payments import payment_kinds


def quarantine_payments(documents: DataFrame, path: str, text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(held, clean): documents with a card or bank account number, and all others. They are written in
    one pass, as the tables ``held=true`` and ``held=false`` in the new folder ``path``, with a column
    ``kinds`` for what was found."""
    kinds = payment_kinds(F.col(text))
    checked = documents.withColumn("kinds", F.coalesce(kinds, F.array()))
    checked.withColumn("held", F.size("kinds") > 0).write.partitionBy("held").parquet(path)
    written = documents.sparkSession.read.schema(checked.schema.add("held", "boolean")).parquet(path)
    return written.where("held").drop("held"), written.where("not held").drop("held")


def document_payment_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are held back for review, and for which kinds of numbers."""
    held, clean = quarantine_payments(tables.load(spark, root, "documents"), workspace.new_folder(spark, "payment-review"))
    return held.withColumn("held", F.lit(True)).union(clean.withColumn("held", F.lit(False))).select("doc_id", "held", "kinds")
