"""Stock ledger jobs: current balance per item and warehouse, movements nested per pair, the
ledger written under each save mode, and the ledger as an external catalog table.

The ledger holds stored balances (``kind = 'balance'``) and movements (``kind = 'move'``).
Item codes are matched after trimming and upper-casing; locations exactly. A movement re-sent
with the same ``move_ref`` for the same pair counts once; movements without a reference are each
their own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quillon import tables, workspace
from quillon.functions.text import strip_space
from quillon.operators import asof, ordered
from quillon.sources import catalog

PAIR = ["item_code", "location"]

# The five writes of the save-mode walk-through, in order.
SAVE_MODE_STEPS = ["overwrite", "append", "ignore", "errorifexists", "overwrite"]

_DISTINCT_MOVES_SQL = """
WITH n AS (SELECT upper(regexp_replace(item_code, '^\\s+|\\s+$', '', 'g')) AS item_code, location, kind, qty, as_of,
                  recorded_at, move_ref FROM stock_ledger),
mv AS (
  SELECT item_code, location, move_ref, as_of, qty FROM (
    SELECT *, row_number() OVER (PARTITION BY item_code, location, move_ref ORDER BY recorded_at, as_of, qty) AS rn
    FROM n WHERE kind = 'move' AND move_ref IS NOT NULL) WHERE rn = 1
  UNION ALL
  SELECT item_code, location, move_ref, as_of, qty FROM n WHERE kind = 'move' AND move_ref IS NULL)
"""

CURRENT_BALANCE_SQL = _DISTINCT_MOVES_SQL + """,
b AS (SELECT item_code, location, as_of, qty FROM (
        SELECT *, row_number() OVER (PARTITION BY item_code, location ORDER BY as_of DESC, qty DESC) AS r
        FROM n WHERE kind = 'balance') WHERE r = 1),
pairs AS (SELECT DISTINCT item_code, location FROM n)
SELECT p.item_code, p.location, b.as_of AS balance_as_of,
       coalesce(b.qty, 0) + coalesce((SELECT sum(m.qty) FROM mv m WHERE m.item_code = p.item_code AND m.location = p.location
                                      AND (b.as_of IS NULL OR m.as_of > b.as_of)), 0) AS current_qty
FROM pairs p LEFT JOIN b ON p.item_code = b.item_code AND p.location = b.location
"""

BALANCE_ON_15_MARCH_SQL = _DISTINCT_MOVES_SQL + """,
kept AS (SELECT item_code, location, kind, as_of, qty FROM n WHERE kind = 'balance' AND as_of <= TIMESTAMPTZ '2024-03-15 00:00:00+00'
         UNION ALL
         SELECT item_code, location, 'move', as_of, qty FROM mv WHERE as_of <= TIMESTAMPTZ '2024-03-15 00:00:00+00'),
b AS (SELECT item_code, location, max(as_of) AS at, arg_max(qty, (as_of, qty)) AS qty FROM kept WHERE kind = 'balance' GROUP BY ALL)
SELECT k.item_code, k.location, any_value(b.at) AS balance_as_of,
       CAST(coalesce(any_value(b.qty), 0) + coalesce(sum(k.qty) FILTER (WHERE k.kind = 'move' AND (b.at IS NULL OR k.as_of > b.at)), 0) AS BIGINT) AS qty
FROM kept k LEFT JOIN b ON k.item_code IS NOT DISTINCT FROM b.item_code AND k.location IS NOT DISTINCT FROM b.location
GROUP BY k.item_code, k.location
"""

NESTED_MOVES_SQL = _DISTINCT_MOVES_SQL + """
SELECT item_code, location, list(row(move_ref, as_of, qty) ORDER BY as_of, move_ref NULLS FIRST, qty) AS moves
FROM mv GROUP BY item_code, location
"""

LEVEL_AFTER_EACH_MOVE_SQL = _DISTINCT_MOVES_SQL + """,
b AS (SELECT item_code, location, as_of, max(qty) AS qty FROM n WHERE kind = 'balance' GROUP BY ALL),
d AS (SELECT m.*, (SELECT max(b.as_of) FROM b WHERE b.item_code = m.item_code AND b.location = m.location AND b.as_of <= m.as_of) AS balance_as_of
      FROM mv m)
SELECT d.item_code, d.location, d.as_of, d.move_ref, d.qty, d.balance_as_of,
       CAST(coalesce((SELECT b.qty FROM b WHERE b.item_code = d.item_code AND b.location = d.location AND b.as_of = d.balance_as_of), 0)
         + coalesce((SELECT sum(x.qty) FROM mv x WHERE x.item_code = d.item_code AND x.location = d.location AND x.as_of <= d.as_of
                     AND (d.balance_as_of IS NULL OR x.as_of > d.balance_as_of)), 0) AS BIGINT) AS level
FROM d
"""

ROWS_PER_KIND_SQL = "SELECT kind, count(*) AS rows FROM stock_ledger GROUP BY kind"

# Rows at the path after each save-mode step, as multiples of the ledger's row count.
SAVE_MODE_ROWS_SQL = """
SELECT step, mode, times * (SELECT count(*) FROM stock_ledger) AS rows, failed
FROM (VALUES (1, 'overwrite', 1, false), (2, 'append', 2, false), (3, 'ignore', 2, false),
             (4, 'errorifexists', 2, true), (5, 'overwrite', 1, false)) AS t(step, mode, times, failed)
"""


def load_ledger(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "stock_ledger")


def normalised(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("item_code", F.upper(strip_space(F.col("item_code"))))


def distinct_moves(ledger: DataFrame) -> DataFrame:
    """Movements with one row per pair and ``move_ref``; the copy recorded first is kept. A
    reference seen under two pairs is a movement of each. Rows without a reference are kept apart
    from the shuffle, so they never gather in the one task that would hold the null key."""
    moves = normalised(ledger).filter(F.col("kind") == "move")
    with_ref = moves.filter(F.col("move_ref").isNotNull())
    first = with_ref.groupBy(*PAIR, "move_ref").agg(F.min(F.struct("recorded_at", "as_of", "qty")).alias("m"))
    kept = first.select(
        *PAIR,
        "move_ref",
        F.col("m.as_of").alias("as_of"),
        F.col("m.qty").alias("qty"),
    )
    no_ref = moves.filter(F.col("move_ref").isNull()).select(*PAIR, "move_ref", "as_of", "qty")
    return kept.unionByName(no_ref)


def current_balance(ledger: DataFrame, instant: Column | None = None) -> DataFrame:
    """Per pair: the latest stored balance (by ``as_of``, ties to the largest quantity) plus every
    movement dated after it, however late it was recorded; pairs without a balance start from
    zero. Both sides are aggregated before they meet, so the join pairs one balance row with the
    per-movement rows, and the final sum is a partial (map-side) aggregate.

    With ``instant``, the balance at that time: rows dated later do not count."""
    in_time = F.lit(True) if instant is None else F.coalesce(F.col("as_of") <= instant, F.lit(True))
    balances = normalised(ledger).filter(F.col("kind") == "balance").filter(in_time)
    latest = balances.groupBy(*PAIR).agg(F.max(F.struct("as_of", "qty")).alias("b"))
    moves = distinct_moves(ledger).filter(in_time)
    item, place = (F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in PAIR)
    dated = latest.select(*[F.col(c).alias(f"of_{c}") for c in PAIR], "b")
    after = (
        moves.join(dated, item & place, "left")
        .filter(F.col("b").isNull() | (F.col("as_of") > F.col("b.as_of")))
        .groupBy(*PAIR)
        .agg(F.sum("qty").alias("moved"))
    )
    # Grouping pairs null with null, which a join on the columns would not.
    both = latest.unionByName(after, allowMissingColumns=True).groupBy(*PAIR).agg(F.max("b").alias("b"), F.max("moved").alias("moved"))
    return both.select(
        *PAIR,
        F.col("b.as_of").alias("balance_as_of"),
        (F.coalesce(F.col("b.qty"), F.lit(0)) + F.coalesce(F.col("moved"), F.lit(0))).cast("long").alias("current_qty"),
    )


def level_history(ledger: DataFrame) -> DataFrame:
    """Each counted movement with the stock ``level`` right after it: the latest stored balance up to
    then (``balance_as_of``), plus all movements since. Movements at one instant share a level; at the
    instant of a balance, the balance counts.

    All movements of a pair are summed up in order of time once. What a balance adds to that sum is
    the same for every movement up to the next balance, so each movement only looks up the last one."""
    pair = F.to_json(F.struct(*PAIR)).alias("pair")
    moves = distinct_moves(ledger).select("*", pair)
    balances = normalised(ledger).where("kind = 'balance'").groupBy(pair, "as_of").agg(F.max("qty").alias("stored"))
    instants = moves.select("pair", "as_of", "qty").unionByName(balances.select("pair", "as_of", F.lit(0).alias("qty")))
    instants = instants.groupBy("pair", "as_of").agg(F.sum("qty").alias("qty"))
    moved = ordered.running_sum(instants, "pair", ["as_of"], "qty", "moved").drop("qty")

    added = balances.join(moved, ["pair", "as_of"]).select("pair", F.col("as_of").alias("balance_as_of"), (F.col("stored") - F.col("moved")).alias("added"))
    dated = asof.latest_before(moves.join(moved, ["pair", "as_of"], "left"), added, ["pair"], "as_of", "balance_as_of")
    level = F.col("moved") + F.coalesce("added", F.lit(0))
    return dated.select(*PAIR, "as_of", "move_ref", F.col("qty").cast("long").alias("qty"), "balance_as_of", level.cast("long").alias("level"))


def nested_moves(ledger: DataFrame) -> DataFrame:
    """One row per pair with movements: ``moves`` as an array of (move_ref, as_of, qty) ordered by
    ``as_of`` then ``move_ref``."""
    moves = distinct_moves(ledger)
    grouped = moves.groupBy(*PAIR).agg(
        F.sort_array(F.collect_list(F.struct("as_of", "move_ref", "qty"))).alias("m")
    )
    return grouped.select(
        *PAIR,
        F.transform(
            "m",
            lambda x: F.struct(
                x["move_ref"].alias("move_ref"), x["as_of"].alias("as_of"), x["qty"].cast("long").alias("qty")
            ),
        ).alias("moves"),
    )


def stock_current_balance(spark: SparkSession, root: str) -> DataFrame:
    return current_balance(load_ledger(spark, root))


def stock_balance_as_of(spark: SparkSession, root: str, instant: str = "2024-03-15 00:00:00+00:00") -> DataFrame:
    """Stock per item and warehouse at ``instant``."""
    at = F.lit(instant).cast("timestamp")
    return current_balance(load_ledger(spark, root), at).withColumnRenamed("current_qty", "qty")


def stock_level_history(spark: SparkSession, root: str) -> DataFrame:
    """The stock level of each item and warehouse after every movement."""
    return level_history(load_ledger(spark, root))


def stock_moves_nested(spark: SparkSession, root: str) -> DataFrame:
    return nested_moves(load_ledger(spark, root))


def ledger_save_modes(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger to one new path under overwrite, append, ignore, error-if-exists and
    overwrite again; after each write, the rows at the path and whether the write failed."""
    path = workspace.new_folder(spark, "ledger-modes")
    steps = catalog.write_mode_steps(load_ledger(spark, root), path, SAVE_MODE_STEPS)
    return spark.createDataFrame(steps, "step int, mode string, rows bigint, failed boolean")


def ledger_external_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the ledger as Parquet, register an external table over the folder, count rows per
    kind through SQL on the table, drop the table, and check that the folder still holds the
    same rows. Returns the counts per kind."""
    folder = workspace.new_folder(spark, "ledger-external")
    ledger = load_ledger(spark, root)
    ledger.write.parquet(folder)
    ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ledger.schema.fields)
    table = catalog.register_external(spark, "default", f"stock_ledger_{uuid.uuid4().hex[:8]}", folder, schema_ddl=ddl)
    try:
        through_table = {r["kind"]: r["rows"] for r in spark.sql(
            f"SELECT kind, count(*) AS rows FROM {table} GROUP BY kind"
        ).collect()}
    finally:
        catalog.drop_table(spark, table)
    from_files = spark.read.parquet(folder).groupBy("kind").agg(F.count("*").alias("rows"))
    left = {r["kind"]: r["rows"] for r in from_files.collect()}
    if left != through_table:
        raise RuntimeError(f"dropping the external table changed its files: {through_table} then {left}")
    return from_files
