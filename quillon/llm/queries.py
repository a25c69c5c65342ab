"""The operators with production settings, over the stored tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon.llm import (
    contamination,
    dialogues,
    divergence,
    languages,
    mixing,
    near_vectors,
    pages,
    quality,
    repeated_text,
    similar_sets,
    top_matches,
    toxicity,
)
from quillon.tables import load


def _held_out(parts: int, part: int) -> Column:
    """Whether a document belongs to the part of the corpus from which nothing is learned."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from three quarters of those that name theirs."""
    documents = load(spark, sf_dir, "documents")
    model = languages.fit(documents.where(~_held_out(4, 2)))
    texts = documents.select("doc_id", _held_out(4, 2).alias("held_out"), "text")
    return languages.identify(texts, model).drop("text")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The probability that each document is toxic, and its toxic passages, learned from four
    fifths of the labelled ones."""
    documents = load(spark, sf_dir, "documents")
    model = toxicity.fit(documents, load(spark, sf_dir, "labels").where(~_held_out(5, 0)))
    scored = toxicity.score(documents.select("doc_id", _held_out(5, 0).alias("held_out"), "text"), model)
    predicted = (F.col("toxicity") >= 0.5).cast("int")
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), predicted.alias("predicted"), "passages")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of each web page."""
    return pages.extract(load(spark, sf_dir, "pages").select("page_id", "url", "html")).drop("html")


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as training examples, from the view of each of its speakers."""
    return dialogues.perspectives(load(spark, sf_dir, "conversations"))


def ratings(labels: DataFrame) -> DataFrame:
    """The labels as grades: 0 for poor texts, 1 for good ones that are toxic, 2 for the rest."""
    grade = F.when(F.col("quality") == 0, 0).when((F.col("quality") == 1) & (F.col("toxic") == 1), 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The expected grade of each document and whether it is good enough to keep, learned from
    four fifths of the labelled ones."""
    documents = load(spark, sf_dir, "documents")
    model = quality.fit(documents, ratings(load(spark, sf_dir, "labels")).where(~_held_out(5, 0)), "grade")
    graded = quality.grade(documents.select("doc_id", _held_out(5, 0).alias("held_out"), "text"), model)
    return graded.drop("text").withColumn("kept", F.col("reach_probability") >= 0.5)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain four fifths of a benchmark item or more."""
    return contamination.contaminated(load(spark, sf_dir, "documents"), load(spark, sf_dir, "benchmark"))


def near_vector_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more, grouped over such links."""
    return near_vectors.near_vectors(load(spark, sf_dir, "embeddings"), threshold=0.95)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five embeddings with the highest inner product with each fiftieth one."""
    embeddings = load(spark, sf_dir, "embeddings")
    return top_matches.top_matches(embeddings.where("vec_id % 50 = 0"), embeddings, k=5)


def source_divergences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far each source departs from the others of its language, and by which words."""
    return divergence.divergences(load(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from each document, with sources
    weighing 3, 1 and 2 in turn and repeated at most twice."""
    return mixing.mix(load(spark, sf_dir, "documents"), weights=(3, 1, 2), share=1.5, most_epochs=2)


def similar_document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents of which 90 % of all runs of three words are common, grouped over such links."""
    return similar_sets.similar_documents(load(spark, sf_dir, "documents"), size=3, percent=90)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words of each document, those it loses to earlier documents in runs of 13 or more, and a
    digest of the words it keeps."""
    documents = load(spark, sf_dir, "documents").select("doc_id", "text")
    kept = repeated_text.remove_repeated(documents, window=13)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))
