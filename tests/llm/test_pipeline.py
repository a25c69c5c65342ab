"""The stages of the corpus pipeline on small tables made up for the test."""

import pytest

import corpus_pipeline
from quillon.llm import contamination, languages, mixing, near_vectors, pages, quality, repeated_text, similar_sets, toxicity

GOOD = [" ".join(f"fine{i}x{k}" for k in range(40)) + " sound prose" for i in range(40)]
BAD = [" ".join(f"junk{i}x{k}" for k in range(40)) + " buy cheap pills" for i in range(40)]
ITEM = " ".join(f"question{k}" for k in range(30))
#: Names that operators give to columns of their own.
CLASHES = """row mark n_shingles component_id signature size taken target source_size words n_words n_removed kept lang_pred
score toxicity passages expected_grade reach_probability hashes id run runs held_out grade epoch key position slice block containment
item_id leader number offset total weight start end learned toxic quality n_links label features""".split()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Good and bad texts with their labels, and among the good ones a copy, a near copy, a text that
    holds a passage of another, and one that holds a benchmark item."""
    folder = str(tmp_path_factory.mktemp("tables"))
    near = GOOD[1].replace("fine1x39", "changed")
    passage = " ".join(f"other{k}" for k in range(60)) + " " + " ".join(GOOD[2].split()[:25]) + " sound prose"
    texts = [*GOOD, *BAD, GOOD[0], near, passage, GOOD[3][:90] + " " + ITEM + " sound prose", None, "", " \n "]
    rows = [(i, t, "en", f"src{i % 3}" if i % 7 else None, len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, (None, GOOD[5], None, None, None)], "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 40), 0) for i in range(80)] + [(None, 1, 0), (81, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, ITEM), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


@pytest.fixture(scope="module")
def documents(spark, tables):
    """With a column for every name that operators use."""
    return spark.read.parquet(f"{tables}/documents.parquet").selectExpr("*", *[f"'own' as {c}" for c in CLASHES]).cache()


KEPT = {
    "quality classifier": lambda ids: set(range(40)) | {80, 81, 82, 83} <= ids and not ids & set(range(40, 80)),
    "near-duplicate join": lambda ids: ids >= set(range(80)) | {82, 83, 84, 85, 86} and not ids & {80, 81},
    "substring dedup": lambda ids: ids >= set(range(80)) | {82, 83} and 80 not in ids,
    "benchmark decontamination": lambda ids: ids >= set(range(83)) | {84, 85, 86} and 83 not in ids,
    "source mixing": lambda ids: ids <= set(range(84)) | {None},
}


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stage(spark, tables, documents, name, stage):
    """What a stage keeps, with all its columns; of an empty table it keeps nothing."""
    kept = stage(spark, documents, tables)
    assert set(kept.columns) == set(documents.columns)
    rows = kept.collect()
    assert KEPT[name]({r.doc_id for r in rows})
    assert all(r[c] == "own" for r in rows for c in CLASHES if (name, c) != ("source mixing", "taken"))
    assert stage(spark, documents.limit(0), tables).count() == 0


def test_operators_beside_columns_of_the_same_names(spark, tables, documents):
    rows = documents.count()
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    assert languages.identify(documents, languages.fit(documents)).count() == rows
    assert toxicity.score(documents, toxicity.fit(documents, labels)).count() == rows
    graded = labels.selectExpr("doc_id", "quality as grade")
    assert quality.grade(documents, quality.fit(documents, graded, "grade")).count() == rows
    assert mixing.mix(documents, (3, 1, 2)).count() == rows
    assert similar_sets.similar_documents(documents).count() == rows
    assert repeated_text.remove_repeated(documents).count() == rows
    assert contamination.contaminated(documents, spark.read.parquet(f"{tables}/benchmark.parquet").selectExpr("*", "1 as id", "2 as run")).count() == 1
    assert pages.extract(documents.withColumnRenamed("text", "html")).count() == rows
    vectors = documents.selectExpr("doc_id as vec_id", "array(1.0D, doc_id) as embedding", *[c for c in CLASHES])
    assert near_vectors.near_vectors(vectors).count() == rows


def test_mix_without_and_with_shared_ids(spark, tables):
    """Documents stay apart in the mix if they have no id or share one."""
    rows = [(None, "a b c", "x"), (None, "d e f g", "x"), (7, "h i", "x"), (7, "j k l m n", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.mixed_sources(spark, df, tables).collect()
    assert sorted((r.text, r.taken) for r in got) == [(t, len(t.split())) for _, t, _ in rows]


def test_mix_repeats_and_cuts_documents(spark, tables):
    """The rows of each source hold as many words as its budget: 21 and 7 of 14 each."""
    rows = [(10 * s + k, f"  a{k} b\tc\nd e f g", f"src{s}", 17) for s in range(2) for k in range(2)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars int")
    got = corpus_pipeline.mixed_sources(spark, df, tables).collect()
    words = {s: sum(len(r.text.split()) for r in got if r.source == s) for s in ("src0", "src1")}
    assert words == {"src0": 21, "src1": 7} and len(got) == 4
    assert all(r.taken == len(r.text.split()) and r.n_chars in (17, len(r.text)) for r in got)

    one = spark.createDataFrame([(1, "  a b\tc\nd e f g", "x", 17), (2, "h " * 3, "y", 6)], df.schema)
    texts = [(r.text, r.taken, r.n_chars) for r in corpus_pipeline.mixed_sources(spark, one, tables).collect()]
    assert sorted(texts) == [("  a b\tc\nd e f g", 7, 17), ("h h", 2, 3)]


def test_pipeline(spark, tables):
    corpus = corpus_pipeline.run(spark, tables)
    ids = {r.doc_id for r in corpus.collect()}
    assert ids and ids <= set(range(40)) | {82, None}
