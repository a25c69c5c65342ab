"""Tables in which a change rewrites only the buckets it touches, and readers pass from one version to
the next at once.

Rows are divided by a hash of their key. Each write goes to a folder of its own; a list of commits
says which folder holds each bucket since which version. A commit is a single file, which
readers see whole or not at all, and nothing that an earlier version needs is changed. So a write
that fails leaves no trace in the table, and earlier versions stay readable.

A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from quillon.sources.files import gathered_by_keys

_COMMITS_DDL = "version int, bucket int, written string, buckets int, key string, columns string"


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _commits(spark: SparkSession, path: str, version: int | None = None) -> list:
    """The latest commit of each bucket, at most as many as the table has buckets."""
    known = spark.read.schema(_COMMITS_DDL).parquet(f"{path}/commits")
    if version is not None:
        known = known.where(F.col("version") <= version)
    found = known.groupBy("bucket").agg(F.max_by(F.struct(*known.columns), "version").alias("c")).select("c.*").collect()
    if not found:
        raise ValueError(f"no version {'' if version is None else version} of a table in {path}")
    return found


def _write(rows: DataFrame, path: str, key: str, buckets: int, touched: Sequence[int], version: int) -> None:
    spark, written = rows.sparkSession, uuid.uuid4().hex
    placed = rows.withColumn("bucket", _bucket(key, buckets)).withColumn("written", F.lit(written))
    gathered_by_keys(placed, ["bucket"]).write.mode("append").partitionBy("written", "bucket").parquet(f"{path}/rows")
    lines = [(version, bucket, written, buckets, key, rows.schema.json()) for bucket in touched]
    spark.createDataFrame(lines, _COMMITS_DDL).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def create(rows: DataFrame, path: str, key: str, buckets: int = 16) -> None:
    """Version 1 of a table in the new folder ``path``. Take enough buckets that one is quickly
    rewritten: some hundred megabytes each."""
    _write(rows, path, key, buckets, range(buckets), 1)


def read(spark: SparkSession, path: str, version: int | None = None) -> DataFrame:
    """The table as of ``version``, by default the latest."""
    return _read(spark, path, _commits(spark, path, version))


def _read(spark: SparkSession, path: str, commits: list) -> DataFrame:
    schema = StructType.fromJson(json.loads(max(commits, key=lambda c: c.version)["columns"]))
    stored = StructType(schema.fields).add("written", StringType()).add("bucket", IntegerType())
    # A filter on the folders alone: files of other versions and buckets are not opened.
    held = F.concat_ws("/", "written", "bucket").isin([f"{c.written}/{c.bucket}" for c in commits])
    return spark.read.schema(stored).parquet(f"{path}/rows").where(held).select(*schema.names)


def latest_version(spark: SparkSession, path: str) -> int:
    return max(c.version for c in _commits(spark, path))


def merge(changes: DataFrame, path: str, merged: Callable[[DataFrame, DataFrame], DataFrame]) -> int:
    """Make a new version in which ``merged(rows, changes)`` replaces the rows of all buckets that
    have a key among ``changes``; returns its number. It must keep the columns of the table and put no
    key into another bucket. Without changes the version stays as it is."""
    spark, commits = changes.sparkSession, _commits(changes.sparkSession, path)
    version, key, buckets = max(c.version for c in commits), commits[0].key, commits[0].buckets
    touched = {r[0] for r in changes.select(_bucket(key, buckets)).distinct().collect()}
    if not touched:
        return version
    rows = _read(spark, path, [c for c in commits if c.bucket in touched])
    _write(merged(rows, changes).select(*rows.columns), path, key, buckets, sorted(touched), version + 1)
    return version + 1
