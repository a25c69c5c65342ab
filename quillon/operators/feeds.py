"""Monthly file-drop checks over a manifest: one row per file with ``path``, ``side`` (``source``
or ``landed``), ``name``, ``modified`` and the whole ``content`` as binary.

A delivery is a data file ``PREFIX_yyyyMM_suffix.txt`` with a TAG file
``PREFIX_yyyyMM_TAG_suffix.txt``; names compare without regard to case. Every check digests the
content where the file is read (map side) and moves only names and 64-character digests through
shuffles, so the size of the files never reaches a join or an aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# A file of a (prefix, month): letters and digits before the first '_', then six digits. Backups and
# TAG files match as well.
MONTH_FILE_PATTERN = r"^([A-Za-z0-9]+)_([0-9]{6})"

# A delivery file: data (no TAG part) or TAG, any case; groups are prefix, month, TAG part, suffix.
DELIVERY_PATTERN = r"(?i)^([a-z0-9]+)_([0-9]{6})_(tag_)?([0-9]+)\.txt$"

# A line of a job log that names the file the job looks for; the group is the name without its folder.
LOOKED_FOR_PATTERN = r"(?m)^Retail file name (?:.*/)?([^/\n]*)$"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("lines", T.LongType()),
        T.StructField("digest", T.StringType()),
    ]
)


def content_digest(content: Column) -> Column:
    """SHA-256 of the bytes as 64 lower-case hex characters."""
    return F.sha2(content, 256)


def newline_count(content: Column) -> Column:
    """Newline-terminated lines: the number of '\\n' bytes, whatever the other bytes are."""
    text = content.cast("string")
    return (F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))).cast("long")


def content_text(content: Column) -> Column:
    """The file as text: UTF-8, or Latin-1, which has a character for every byte, where it is not."""
    text = content.cast("string")
    return F.when(F.is_valid_utf8(text), text).otherwise(F.decode(content, "ISO-8859-1"))


def source_files(files: DataFrame) -> DataFrame:
    return files.filter(F.col("side") == "source")


def digests(files: DataFrame) -> DataFrame:
    """Path, side, name, size in bytes and SHA-256 digest of every file, empty files included."""
    return files.select(
        "path",
        "side",
        "name",
        F.octet_length("content").cast("long").alias("bytes"),
        content_digest(F.col("content")).alias("digest"),
    )


def discover(files: DataFrame) -> DataFrame:
    """Source files of each (prefix, month), oldest first: ``seq`` 1 is the oldest file of its
    group, ties broken by name. Only name and time are read, never the content."""
    src = source_files(files).select("name", "modified")
    prefix = F.upper(F.regexp_extract("name", MONTH_FILE_PATTERN, 1))
    month = F.regexp_extract("name", MONTH_FILE_PATTERN, 2)
    found = src.filter(F.col("name").rlike(MONTH_FILE_PATTERN)).select(
        prefix.alias("prefix"), month.alias("month"), "name", "modified"
    )
    order = F.row_number().over(Window.partitionBy("prefix", "month").orderBy("modified", "name"))
    return found.withColumn("seq", order.cast("int"))


def delivery_files(files: DataFrame) -> DataFrame:
    """Files whose names are delivery names, with their delivery key and kind. The suffix is a number
    of any length, kept as text without leading zeros."""
    name = F.col("name")
    return files.filter(name.rlike(DELIVERY_PATTERN)).select(
        "*",
        F.upper(F.regexp_extract(name, DELIVERY_PATTERN, 1)).alias("prefix"),
        F.regexp_extract(name, DELIVERY_PATTERN, 2).alias("month"),
        F.regexp_replace(F.regexp_extract(name, DELIVERY_PATTERN, 4), "^0+(?=.)", "").alias("suffix"),
        (F.regexp_extract(name, DELIVERY_PATTERN, 3) != "").alias("is_tag"),
    )


def suffix_number(suffix: str = "suffix") -> Column:
    """The suffix as an integer; null if it is too long for one."""
    return F.col(suffix).try_cast("int").alias(suffix)


def completeness(files: DataFrame) -> DataFrame:
    """Per delivery named by any source data or TAG file: whether each of the two arrived (an
    empty file counts as arrived) and whether both did."""
    parts = delivery_files(source_files(files).select("name"))
    return (
        parts.groupBy("prefix", "month", "suffix")
        .agg(F.bool_or(~F.col("is_tag")).alias("has_data"), F.bool_or("is_tag").alias("has_tag"))
        .select("prefix", "month", suffix_number(), "has_data", "has_tag", (F.col("has_data") & F.col("has_tag")).alias("complete"))
    )


def month_summary(files: DataFrame, runs: DataFrame) -> DataFrame:
    """Per prefix and month: deliveries expected (a file is at the source, or a job looked for the
    TAG file), and how many of them are complete at the source, landed, and landed unchanged."""
    status = F.col("status")
    at_source = delivery_files(reconcile(files).filter(status != "unexpected"))
    looked_for = delivery_files(runs.select(F.explode(F.regexp_extract_all("log_text", F.lit(LOOKED_FOR_PATTERN), F.lit(1))).alias("name")))
    parts = at_source.unionByName(looked_for.filter("is_tag"), allowMissingColumns=True)

    def both(reached: Column) -> Column:
        there = F.coalesce(reached, F.lit(False))
        return F.bool_or(there & F.col("is_tag")) & F.bool_or(there & ~F.col("is_tag"))

    deliveries = parts.groupBy("prefix", "month", "suffix").agg(
        both(status.isNotNull()).alias("complete"),
        both(status.isin("match", "mismatch")).alias("landed"),
        both(status == "match").alias("loaded"),
    )
    return deliveries.groupBy("prefix", "month").agg(
        F.count(F.lit(1)).alias("expected"), *[F.count_if(c).alias(c) for c in ("complete", "landed", "loaded")]
    )


def reconcile(files: DataFrame) -> DataFrame:
    """Pair files by exact name across the two sides: ``match`` (equal content), ``mismatch``,
    ``missing`` (source only) or ``unexpected`` (landed only). Digests are taken before the
    join, so only names and digests are shuffled."""
    d = digests(files)
    src = d.filter(F.col("side") == "source").select("name", F.col("digest").alias("src"))
    landed = d.filter(F.col("side") == "landed").select("name", F.col("digest").alias("dst"))
    both = src.join(landed, "name", "full")
    status = (
        F.when(F.col("dst").isNull(), "missing")
        .when(F.col("src").isNull(), "unexpected")
        .when(F.col("src") == F.col("dst"), "match")
        .otherwise("mismatch")
    )
    return both.select("name", status.alias("status"))


def delivery_checks(files: DataFrame) -> DataFrame:
    """One row per delivery found at the source: its data and TAG presence, whether every one
    of its source files has an equal landed copy, and so whether it may load."""
    status = reconcile(files)
    parts = delivery_files(source_files(files).select("name")).join(status, "name", "left")
    return (
        parts.groupBy("prefix", "month", "suffix")
        .agg(
            F.bool_or(~F.col("is_tag")).alias("has_data"),
            F.bool_or("is_tag").alias("has_tag"),
            F.bool_and(F.col("status") == "match").alias("all_landed_equal"),
            F.sort_array(F.collect_set(F.when(F.col("status") != "match", F.concat_ws(":", "name", "status")))).alias("problems"),
        )
        .withColumn("loadable", F.col("has_data") & F.col("has_tag") & F.col("all_landed_equal"))
    )


def tag_agreement(files: DataFrame) -> DataFrame:
    """Per delivery at the source: the TAG file's ``FILE=``, ``RECORDS=`` and ``MONTH=`` entries
    against the data file's name (any case), newline count and the month in the delivery name.
    Contents are parsed where they are read; one aggregate per delivery gathers the two files."""
    parts = delivery_files(source_files(files))
    text = F.col("content").cast("string")

    def entry(key: str):
        return F.when(F.col("is_tag") & text.rlike(f"(?m)^{key}="), F.regexp_extract(text, f"(?m)^{key}=(.*)$", 1))

    parsed = parts.select(
        "prefix", "month", "suffix", "is_tag", "name",
        newline_count(F.col("content")).alias("lines"),
        entry("FILE").alias("tag_file_entry"),
        entry("RECORDS").alias("tag_records_text"),
        entry("MONTH").alias("tag_month"),
    )
    data = ~F.col("is_tag")
    per = parsed.groupBy("prefix", "month", "suffix").agg(
        F.min(F.when(data, F.col("name"))).alias("data_file"),
        F.min(F.when(data, F.col("lines"))).alias("data_lines"),
        F.min(F.when(F.col("is_tag"), F.col("name"))).alias("tag_file"),
        F.min("tag_file_entry").alias("tag_file_entry"),
        F.min("tag_records_text").alias("tag_records_text"),
        F.min("tag_month").alias("tag_month"),
    )
    records = F.col("tag_records_text").try_cast("long")
    return per.select(
        "prefix", "month", suffix_number(), "data_file", "tag_file", "data_lines",
        records.alias("tag_records"), "tag_month",
        F.coalesce(F.upper("tag_file_entry") == F.upper("data_file"), F.lit(False)).alias("file_agrees"),
        F.coalesce(records == F.col("data_lines"), F.lit(False)).alias("records_agree"),
        F.coalesce(F.col("tag_month") == F.col("month"), F.lit(False)).alias("month_agrees"),
    )


def _read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    # An empty ledger is written once, so later reads never meet a missing folder; ``ignore``
    # leaves an existing ledger untouched.
    spark.createDataFrame([], LEDGER_SCHEMA).write.mode("ignore").parquet(ledger_path)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)


def load_once(spark: SparkSession, files: DataFrame, table_path: str, ledger_path: str) -> DataFrame:
    """Load the data lines of every loadable delivery not yet in the ledger into a table
    partitioned by month (and by file within the month), then append one ledger row per loaded
    file. Returns the ledger after the run.

    Each file's lines overwrite only that file's own partition folder, and the ledger is written
    last, so a run stopped anywhere and started again rewrites the same folders with the same
    rows and then records them once; a rerun after success finds nothing new and adds nothing.
    Incomplete or mismatched deliveries are left out (``delivery_checks`` reports why).
    """
    ledger = _read_ledger(spark, ledger_path)
    ok = delivery_checks(files).filter("loadable").select("prefix", "month", "suffix")
    data = (
        delivery_files(source_files(files))
        .filter(~F.col("is_tag"))
        .join(ok, ["prefix", "month", "suffix"], "left_semi")
        .join(ledger.select("name"), "name", "left_anti")
    )
    data = data.select("name", "month", "content").persist()
    try:
        text = content_text(F.col("content"))
        pieces = data.select(
            "month",
            F.col("name").alias("file_name"),
            newline_count(F.col("content")).alias("n"),
            F.posexplode(F.split(text, "\n")).alias("line_no", "line"),
        )
        # Newline-terminated lines, plus a last line that lacks its newline (never dropped).
        lines = pieces.filter((F.col("line_no") < F.col("n")) | (F.col("line") != "")).select(
            "month", "file_name", (F.col("line_no") + 1).cast("long").alias("line_no"), "line"
        )
        (
            lines.repartition("month", "file_name")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("month", "file_name")
            .parquet(table_path)
        )
        new_rows = data.select(
            "name", "month", newline_count(F.col("content")).alias("lines"), content_digest(F.col("content")).alias("digest")
        )
        new_rows.write.mode("append").parquet(ledger_path)
    finally:
        data.unpersist()
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger_path)
