"""From raw documents to a training corpus, in stages that can be run one after another.

Each stage takes a session, the documents kept so far and the folder of the stored tables, and
returns the documents it keeps. ``run`` writes the result of each stage as Parquet in the session's
shared folder and reads it again for the next, so a lost executor costs no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.llm import contamination, mixing, quality, repeated_text, similar_sets
from quillon.llm.queries import ratings
from quillon.tables import load
from quillon.workspace import new_folder


def _others(documents: DataFrame) -> Column:
    """All columns but the text, out of the way of those that an operator adds."""
    return F.struct(*[c for c in documents.columns if c != "text"]).alias("others")


def good_documents(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that probably rate better than the lowest grade."""
    model = quality.fit(load(spark, sf_dir, "documents"), ratings(load(spark, sf_dir, "labels")), "grade")
    graded = quality.grade(documents.select(_others(documents), "text"), model)
    return graded.where("reach_probability >= 0.5").select("others.*", "text").select(*documents.columns)


def distinct_documents(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group linked by a similarity of 0.8 or
    more on runs of five words. Of rows that share an id, all or none stay."""
    groups = similar_sets.similar_documents(documents, size=5, percent=80)
    others = groups.where("component_id <> doc_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)


def without_repeated_passages(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Documents less the runs of 13 words or more that an earlier one has. ``n_chars`` follows
    the text; documents of which nothing is left go."""
    cut = repeated_text.remove_repeated(documents.select(_others(documents), "doc_id", "text"), window=13)
    left = cut.where("n_removed = 0 or n_removed < n_words")
    if "n_chars" in documents.columns:
        n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("others.n_chars"))
        left = left.withColumn("others", F.col("others").withField("n_chars", n_chars.cast(documents.schema["n_chars"].dataType)))
    return left.select("others.*", "text").select(*documents.columns)


def without_benchmark_items(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that do not contain four fifths of a benchmark item."""
    leaks = contamination.contaminated(documents, load(spark, sf_dir, "benchmark"))
    return documents.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*documents.columns)


def mixed_sources(spark: SparkSession, documents: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, one row for each epoch that takes them, with the words ``taken``;
    sources weigh 3, 1 and 2 in turn, and none is repeated more than twice. A document at the cut
    ends after its last word taken, and ``n_chars`` follows. Documents the mix does not reach go."""
    rows = documents.select(_others(documents), "doc_id", "source", "text")
    mixed = mixing.mix(rows, weights=(3, 1, 2), share=1.0, most_epochs=2, carried=("others", "text")).where("taken > 0")
    epochs = F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(F.col("taken") / F.col("size"))))
    rows = mixed.select("others", "text", "size", "taken", epochs.alias("epoch"))
    rows = rows.withColumn("taken", F.least("size", F.col("taken") - (F.col("epoch") - 1) * F.col("size")))
    cut = F.col("taken") < F.col("size")
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + mixing.WORD), F.lit(0))
    rows = rows.withColumn("text", F.when(cut, F.array_join(F.slice(words, 1, F.col("taken").cast("int")), "")).otherwise(F.col("text")))
    columns = {c: F.col("others")[c] for c in documents.columns if c not in ("text", "taken")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(cut, F.length("text").cast(documents.schema["n_chars"].dataType)).otherwise(columns["n_chars"])
    return rows.select(*[column.alias(c) for c, column in columns.items()], "text", "taken")


STAGES = [
    ("quality classifier", good_documents),
    ("near-duplicate join", distinct_documents),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The corpus after all stages."""
    documents = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_folder(spark, name.replace(" ", "-"))
        stage(spark, documents, sf_dir).write.parquet(path)
        documents = spark.read.parquet(path)
    return documents
