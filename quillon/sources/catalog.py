"""Catalog tables: databases, managed partitioned and bucketed tables, external tables, and the
save modes of a path write.

Databases get an explicit location under the shared work folder, so the jobs do not depend on
where the session's warehouse happens to be.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

from quillon import workspace
from quillon.sources.files import gathered_by_keys

SAVE_MODES = ("overwrite", "append", "ignore", "errorifexists")


def _ident(name: str) -> str:
    if not name.replace("_", "").isalnum():
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the database if it is absent; returns its name."""
    if not spark.catalog.databaseExists(name):
        loc = location or workspace.new_folder(spark, f"db-{name}")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(name)} LOCATION '{loc}'")
    return name


def list_tables(spark: SparkSession, database: str) -> list[str]:
    return [t.name for t in spark.catalog.listTables(database)]


def save_partitioned_table(
    df: DataFrame,
    database: str,
    table: str,
    partition_by: Sequence[str],
    mode: str = "overwrite",
) -> str:
    """Save ``df`` as a managed table partitioned by ``partition_by``; returns the full name."""
    full = f"{_ident(database)}.{_ident(table)}"
    gathered_by_keys(df, partition_by).write.mode(mode).partitionBy(*partition_by).saveAsTable(full)
    return full


def save_bucketed_table(
    df: DataFrame,
    database: str,
    table: str,
    buckets: int,
    bucket_by: Sequence[str],
    sort_by: Sequence[str] | None = None,
    files_per_bucket: int = 1,
    mode: str = "overwrite",
) -> str:
    """Save a table hashed into ``buckets`` buckets on ``bucket_by`` and sorted inside each file.

    The rows are first hash-partitioned on the bucket columns into ``buckets *
    files_per_bucket`` tasks. Spark's shuffle hash and its bucket hash agree, so each task holds
    one bucket and the table gets ``files_per_bucket`` files per bucket rather than one per task
    and bucket. Later joins and aggregations on the bucket columns read it without a shuffle.
    """
    full = f"{_ident(database)}.{_ident(table)}"
    (
        df.repartition(buckets * files_per_bucket, *bucket_by)
        .write.mode(mode)
        .bucketBy(buckets, *bucket_by)
        .sortBy(*(sort_by or bucket_by))
        .saveAsTable(full)
    )
    return full


def table_bucket_spec(spark: SparkSession, full_name: str) -> dict:
    """Bucket count, bucket columns and sort columns as the catalog records them."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {full_name}").collect()
    info = {r.col_name: r.data_type for r in rows}
    return {
        "buckets": int(info.get("Num Buckets", 0) or 0),
        "bucket_columns": info.get("Bucket Columns"),
        "sort_columns": info.get("Sort Columns"),
    }


def register_external(spark: SparkSession, database: str, table: str, location: str, fmt: str = "parquet", schema_ddl: str | None = None) -> str:
    """Register files already at ``location`` as an external table; dropping it keeps them."""
    full = f"{_ident(database)}.{_ident(table)}"
    cols = f"({schema_ddl}) " if schema_ddl else ""
    spark.sql(f"CREATE TABLE {full} {cols}USING {fmt} LOCATION '{location}'")
    return full


def drop_table(spark: SparkSession, full_name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {full_name}")


def write_mode_steps(df: DataFrame, path: str, modes: Sequence[str], fmt: str = "parquet") -> list[tuple[int, str, int, bool]]:
    """Write ``df`` to ``path`` once per mode in order; returns (step, mode, rows at the path
    afterwards, failed) per write. An error-if-exists write onto existing data fails and
    changes nothing; ignore skips the write when data is there."""
    out = []
    for step, mode in enumerate(modes, start=1):
        if mode not in SAVE_MODES:
            raise ValueError(f"unknown save mode {mode!r}")
        failed = False
        try:
            df.write.mode(mode).format(fmt).save(path)
        except AnalysisException:
            failed = True
        rows = df.sparkSession.read.format(fmt).load(path).count()
        out.append((step, mode, rows, failed))
    return out
