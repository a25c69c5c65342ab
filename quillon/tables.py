"""Loading the input tables, one Parquet dataset per table name under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from ``root``; Parquet keeps filters and column pruning at the scan."""
    return spark.read.parquet(table_path(root, name))
