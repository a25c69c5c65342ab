"""Bank transaction reports: per-user running and trailing totals, grouped statistics,
outliers, percentiles, feature encodings, sampling, layouts and shard scans.

Every per-user ordering is transaction time, then transaction id.
"""

from __future__ import annotations

import secrets

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quillon import tables, workspace
from quillon.functions.dates import MICROS_PER_DAY, utc_date, utc_hour_of_day
from quillon.operators import layout, ordered

TXN_ORDER = ["txn_ts", "txn_id"]
TXN_COLUMNS = ["txn_id", "user_id", "txn_type", "location", "merchant_cat", "amount", "txn_ts", "is_fraud"]

# Fixed vocabulary of transaction types, in id order 0..3.
TXN_TYPES = ["card", "online", "atm", "transfer"]


def load_txns(spark: SparkSession, root: str) -> DataFrame:
    return tables.load(spark, root, "bank_txns")


_ORDERED = "PARTITION BY user_id ORDER BY txn_ts, txn_id"

RUNNING_TOTAL_SQL = f"""
SELECT txn_id, user_id, sum(amount) OVER ({_ORDERED} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_amount
FROM bank_txns
"""

REMAINING_TOTAL_SQL = f"""
SELECT txn_id, user_id, sum(amount) OVER ({_ORDERED} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS remaining_amount
FROM bank_txns
"""

NEXT_PAIR_SUM_SQL = f"""
SELECT txn_id, user_id, sum(amount) OVER ({_ORDERED} ROWS BETWEEN CURRENT ROW AND 1 FOLLOWING) AS pair_amount
FROM bank_txns
"""

USER_24H_SUM_SQL = """
SELECT txn_id, user_id, sum(amount) OVER (PARTITION BY user_id ORDER BY txn_ts
       RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND CURRENT ROW) AS day_amount
FROM bank_txns
"""

MOVING_AVG_7D_SQL = """
SELECT txn_id, user_id, avg(amount) OVER (PARTITION BY user_id ORDER BY txn_ts
       RANGE BETWEEN INTERVAL 7 DAYS PRECEDING AND CURRENT ROW) AS avg_7d
FROM bank_txns
"""

STATS_BY_TYPE_SQL = """
SELECT txn_type, merchant_cat, count(*) AS txns, sum(amount) AS total, avg(amount) AS mean,
       min(amount) AS min_amount, max(amount) AS max_amount
FROM bank_txns GROUP BY txn_type, merchant_cat
"""

USER_CENTERED_SQL = """
SELECT txn_id, user_id, amount - avg(amount) OVER (PARTITION BY user_id) AS centered FROM bank_txns
"""

AMOUNT_ANOMALIES_SQL = """
WITH s AS (
  SELECT txn_id, user_id, amount, avg(amount) OVER (PARTITION BY user_id) AS m,
         stddev_samp(amount) OVER (PARTITION BY user_id) AS sd, count(amount) OVER (PARTITION BY user_id) AS n
  FROM bank_txns
)
SELECT txn_id, user_id, amount, (amount - m) / sd AS z FROM s
WHERE n >= 2 AND sd > 0 AND amount IS NOT NULL AND abs((amount - m) / sd) > 3
"""

TYPE_INDEX_SQL = """
SELECT txn_id, CAST(list_position(['card', 'online', 'atm', 'transfer'], txn_type) - 1 AS INTEGER) AS txn_type_idx
FROM bank_txns
"""

FEATURE_SCREENING_SQL = """
WITH f AS (SELECT amount, CAST(hour(txn_ts AT TIME ZONE 'UTC') AS DOUBLE) AS hour, CAST(is_fraud AS DOUBLE) AS is_fraud
           FROM bank_txns)
SELECT 'amount' AS feature_a, 'hour' AS feature_b, avg(CASE WHEN amount IS NULL THEN 1.0 ELSE 0 END) AS null_share_a,
       avg(CASE WHEN hour IS NULL THEN 1.0 ELSE 0 END) AS null_share_b, corr(amount, hour) AS corr FROM f
UNION ALL
SELECT 'amount', 'is_fraud', avg(CASE WHEN amount IS NULL THEN 1.0 ELSE 0 END),
       avg(CASE WHEN is_fraud IS NULL THEN 1.0 ELSE 0 END), corr(amount, is_fraud) FROM f
UNION ALL
SELECT 'hour', 'is_fraud', avg(CASE WHEN hour IS NULL THEN 1.0 ELSE 0 END),
       avg(CASE WHEN is_fraud IS NULL THEN 1.0 ELSE 0 END), corr(hour, is_fraud) FROM f
"""

CLUSTERED_LAYOUT_SQL = """
SELECT txn_id, user_id, txn_type, location, merchant_cat, amount, txn_ts, is_fraud,
       CAST(txn_ts AT TIME ZONE 'UTC' AS DATE) AS txn_date
FROM bank_txns
"""

COUNTS_BY_TYPE_SQL = "SELECT txn_type, count(*) AS rows, sum(amount) AS total FROM bank_txns GROUP BY txn_type"

SHARD_COUNTS_FEB_MAR_2024_SQL = """
SELECT strftime(txn_ts AT TIME ZONE 'UTC', '%Y%m') AS suffix, count(*) AS rows FROM bank_txns
WHERE strftime(txn_ts AT TIME ZONE 'UTC', '%Y%m') BETWEEN '202402' AND '202403' GROUP BY 1
"""


def txn_running_total(spark: SparkSession, root: str) -> DataFrame:
    t = load_txns(spark, root).select("txn_id", "user_id", "txn_ts", "amount")
    return ordered.running_sum(t, "user_id", TXN_ORDER, "amount", "running_amount").select(
        "txn_id", "user_id", "running_amount"
    )


def txn_remaining_total(spark: SparkSession, root: str) -> DataFrame:
    t = load_txns(spark, root).select("txn_id", "user_id", "txn_ts", "amount")
    return ordered.running_sum(t, "user_id", TXN_ORDER, "amount", "remaining_amount", reverse=True).select(
        "txn_id", "user_id", "remaining_amount"
    )


def txn_next_pair_sum(spark: SparkSession, root: str) -> DataFrame:
    t = load_txns(spark, root).select("txn_id", "user_id", "txn_ts", "amount")
    return ordered.next_pair_sum(t, "user_id", TXN_ORDER, "amount", "pair_amount").select(
        "txn_id", "user_id", "pair_amount"
    )


def txn_user_24h_sum(spark: SparkSession, root: str) -> DataFrame:
    t = load_txns(spark, root).select("txn_id", "user_id", "txn_ts", "amount")
    return ordered.trailing_range(t, "user_id", "txn_ts", "amount", "day_amount", MICROS_PER_DAY).select(
        "txn_id", "user_id", "day_amount"
    )


def txn_moving_avg_7d(spark: SparkSession, root: str) -> DataFrame:
    t = load_txns(spark, root).select("txn_id", "user_id", "txn_ts", "amount")
    return ordered.trailing_range(
        t, "user_id", "txn_ts", "amount", "avg_7d", 7 * MICROS_PER_DAY, how="avg"
    ).select("txn_id", "user_id", "avg_7d")


def stats_by_type(txns: DataFrame) -> DataFrame:
    return txns.groupBy("txn_type", "merchant_cat").agg(
        F.count(F.lit(1)).alias("txns"),
        F.sum("amount").alias("total"),
        F.avg("amount").alias("mean"),
        F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"),
    )


def txn_stats_by_type(spark: SparkSession, root: str) -> DataFrame:
    return stats_by_type(load_txns(spark, root))


def txn_user_centered(spark: SparkSession, root: str) -> DataFrame:
    t = ordered.with_key_stats(load_txns(spark, root).select("txn_id", "user_id", "amount"), "user_id", "amount")
    return t.select("txn_id", "user_id", (F.col("amount") - F.col("__mean")).alias("centered"))


def amount_anomalies(txns: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Rows whose amount is more than ``threshold`` sample deviations from the user's mean."""
    t = ordered.with_key_stats(txns.select("txn_id", "user_id", "amount"), "user_id", "amount")
    z = (F.col("amount") - F.col("__mean")) / F.col("__sd")
    return (
        t.filter((F.col("__n") >= 2) & (F.col("__sd") > 0) & F.col("amount").isNotNull())
        .withColumn("z", z)
        .filter(F.abs(F.col("z")) > threshold)
        .select("txn_id", "user_id", "amount", "z")
    )


def txn_amount_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return amount_anomalies(load_txns(spark, root))


def daily_amounts(txns: DataFrame) -> DataFrame:
    """A quantile sketch of the amounts of each user and UTC day. Sketches of any days can be merged, so
    the table is kept and only new days are added to it."""
    known = txns.where(F.col("amount").isNotNull())
    return known.groupBy("user_id", utc_date(F.col("txn_ts")).alias("day")).agg(F.kll_sketch_agg_double("amount").alias("amounts"))


def outlying_amounts(txns: DataFrame, amounts: DataFrame, spread: float = 3.0, least: int = 8) -> DataFrame:
    """Transactions whose amount lies more than ``spread`` times the width of the user's middle half
    outside that half, with ``times`` that width from the median. Up to a quarter of the user's amounts may
    be outliers without moving these limits, while they would widen a mean and deviation.

    ``amounts`` are the sketches of the days to compare with. Users with fewer than ``least`` amounts or
    no width have no outliers."""
    merged = amounts.groupBy("user_id").agg(F.kll_merge_agg_double("amounts").alias("all"))
    quarters = F.kll_sketch_get_quantile_double("all", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    usual = merged.where(F.kll_sketch_get_n_double("all") >= least).select("user_id", quarters.alias("q"))
    usual = usual.select("user_id", F.col("q")[0].alias("low"), F.col("q")[1].alias("median"), F.col("q")[2].alias("high"))
    width = F.col("high") - F.col("low")
    outside = (F.col("amount") < F.col("low") - spread * width) | (F.col("amount") > F.col("high") + spread * width)
    return txns.join(usual.where(width > 0), "user_id").where(outside).select(
        "txn_id", "user_id", "amount", "median", ((F.col("amount") - F.col("median")) / width).alias("times")
    )


def txn_outlying_amounts(spark: SparkSession, root: str) -> DataFrame:
    txns = load_txns(spark, root)
    return outlying_amounts(txns, daily_amounts(txns))


def amount_percentiles(txns: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile per type from mergeable quantile sketches; the rank
    error is at most 1 / ``accuracy``."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return txns.groupBy("txn_type").agg(q.alias("__q")).select(
        "txn_type", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )


def txn_amount_percentiles_approx(spark: SparkSession, root: str) -> DataFrame:
    return amount_percentiles(load_txns(spark, root))


def split_of(txn_id: F.Column, test_percent: int = 10, seed: int = 17) -> F.Column:
    """'test' for about ``test_percent``% of ids, chosen by a hash of the id alone."""
    return F.when(F.pmod(F.xxhash64(txn_id, F.lit(seed)), F.lit(100)) < test_percent, F.lit("test")).otherwise(
        F.lit("train")
    )


def txn_train_test_split(spark: SparkSession, root: str) -> DataFrame:
    labelled = load_txns(spark, root).filter(F.col("is_fraud").isNotNull())
    return labelled.select("txn_id", split_of(F.col("txn_id")).alias("split"))


def type_index(txn_type: F.Column, vocabulary: list[str] = TXN_TYPES) -> F.Column:
    """Position of the exact text in ``vocabulary`` from 0; null when absent."""
    pos = F.array_position(F.array(*[F.lit(v) for v in vocabulary]), txn_type)
    return F.when(pos > 0, pos - 1).cast("int")


def txn_type_index(spark: SparkSession, root: str) -> DataFrame:
    return load_txns(spark, root).select("txn_id", type_index(F.col("txn_type")).alias("txn_type_idx"))


def hash_bucket(value: F.Column, buckets: int) -> F.Column:
    """Bucket 0..buckets-1 from the 64-bit xxHash of the value: the same in every run."""
    return F.pmod(F.xxhash64(value), F.lit(buckets)).cast("int")


def merchant_hash_bucket(spark: SparkSession, root: str, buckets: int = 8) -> DataFrame:
    cats = load_txns(spark, root).select("merchant_cat").distinct()
    return cats.select("merchant_cat", hash_bucket(F.col("merchant_cat"), buckets).alias("bucket"))


def feature_screening(features: DataFrame, names: list[str]) -> DataFrame:
    """Null share of each feature and Pearson correlation of every ordered pair, from one
    aggregation pass; correlation uses the rows where both are non-null."""
    aggs = [F.avg(F.col(n).isNull().cast("double")).alias(f"null_{n}") for n in names]
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    aggs += [F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"corr_{a}_{b}") for a, b in pairs]
    one = features.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(a).alias("feature_a"),
                F.lit(b).alias("feature_b"),
                F.col(f"null_{a}").alias("null_share_a"),
                F.col(f"null_{b}").alias("null_share_b"),
                F.col(f"corr_{a}_{b}").alias("corr"),
            )
            for a, b in pairs
        ]
    )
    return one.select(F.inline(rows))


def txn_feature_screening(spark: SparkSession, root: str) -> DataFrame:
    t = load_txns(spark, root).select("amount", utc_hour_of_day(F.col("txn_ts")).alias("hour"), "is_fraud")
    return feature_screening(t, ["amount", "hour", "is_fraud"])


def pseudonym(value: F.Column, salt: str) -> F.Column:
    """Hex SHA-256 of the salt followed by the value's text."""
    return F.sha2(F.concat(F.lit(salt), value.cast("string")), 256)


def masked_sample(txns: DataFrame, salt: str, percent: int = 10, seed: int = 29) -> DataFrame:
    """Every transaction of about ``percent``% of users, chosen by a hash of the user id, with
    the id replaced by its salted pseudonym."""
    chosen = F.pmod(F.xxhash64(F.col("user_id"), F.lit(seed)), F.lit(100)) < percent
    return txns.filter(chosen).select(
        pseudonym(F.col("user_id"), salt).alias("user_key"), "txn_type", "amount", "txn_ts"
    )


def txn_masked_sample(spark: SparkSession, root: str) -> DataFrame:
    """The salt is the session's ``spark.quillon.pseudonymSalt``, a secret of whoever runs the job.
    Without it each run draws its own, and pseudonyms of different runs cannot be matched."""
    salt = spark.conf.get("spark.quillon.pseudonymSalt", None) or secrets.token_hex(32)
    return masked_sample(load_txns(spark, root), salt)


def write_clustered_by_day(txns: DataFrame, path: str) -> None:
    """One folder per UTC day; rows range-partitioned on (day, user) so a busy day spreads
    over several tasks and files, each file sorted by user for min/max skipping."""
    dated = txns.withColumn("txn_date", utc_date(F.col("txn_ts")))
    (
        dated.repartitionByRange("txn_date", "user_id")
        .sortWithinPartitions("txn_date", "user_id")
        .write.mode("overwrite")
        .partitionBy("txn_date")
        .parquet(path)
    )


def txn_clustered_layout(spark: SparkSession, root: str) -> DataFrame:
    path = workspace.new_folder(spark, "txns-by-day")
    write_clustered_by_day(load_txns(spark, root), path)
    return spark.read.parquet(path).select(*TXN_COLUMNS, "txn_date")


def file_ranges(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Per file of a Parquet folder: its number, rows, and the smallest and largest value of each column."""
    found = spark.read.parquet(path).groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.count(F.lit(1)).alias("rows"), *[how(c).alias(f"{name}_{c}") for c in columns for how, name in ((F.min, "least"), (F.max, "most"))]
    )
    return found.withColumn("file", F.row_number().over(Window.orderBy("file")))


def txn_two_way_layout(spark: SparkSession, root: str) -> DataFrame:
    """Transactions written so that filters on the user and on the amount both skip most files; returns
    what each file covers."""
    path = workspace.new_folder(spark, "txns-along-curve")
    layout.write_along_curve(load_txns(spark, root), path, ["user_id", "amount"], files=64)
    return file_ranges(spark, path, ["user_id", "amount"])


def month_suffixes(first: str, last: str) -> list[str]:
    """yyyyMM texts from ``first`` to ``last`` inclusive."""
    y, m = int(first[:4]), int(first[4:])
    out = []
    while f"{y:04d}{m:02d}" <= last:
        out.append(f"{y:04d}{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


SHARD_COUNT_SCHEMA = T.StructType([T.StructField("suffix", T.StringType()), T.StructField("rows", T.LongType())])


def shard_counts(spark: SparkSession, base: str, prefix: str, first: str, last: str) -> DataFrame:
    """Rows per shard folder ``{base}/{prefix}{yyyyMM}`` for suffixes in [first, last].

    The shards are chosen by name in the path glob, so folders outside the range are never
    listed or read; the count reads only Parquet footers and the file path of each row.
    """
    names = ",".join(f"{prefix}{s}" for s in month_suffixes(first, last))
    try:
        shards = spark.read.parquet(f"{base.rstrip('/')}/{{{names}}}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":  # no shard of these months
            raise
        return spark.createDataFrame([], SHARD_COUNT_SCHEMA)
    pattern = f"/{prefix}([0-9]{{6}})/"
    return (
        shards.select(F.regexp_extract(F.col("_metadata.file_path"), pattern, 1).alias("suffix"))
        .groupBy("suffix")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def counts_by_type(txns: DataFrame) -> DataFrame:
    return txns.groupBy("txn_type").agg(F.count(F.lit(1)).alias("rows"), F.sum("amount").alias("total"))


def orc_counts_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Rows and total amount per type from transactions kept as ORC files."""
    return counts_by_type(spark.read.orc(path))


def predicted_locations(txns: DataFrame, held_out: Column) -> DataFrame:
    """The place each transaction most likely has: where its user mostly is, or where most
    transactions are for users without a known place. Learned from the rows that are not
    ``held_out``. Places are counted per user in each task first, and the counts are small."""
    txns = txns.withColumn("held_out", held_out)
    seen = txns.filter(~F.col("held_out") & F.col("location").isNotNull())
    counts = seen.groupBy("user_id", "location").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("user_id").agg(F.max_by("location", F.struct("n", "location")).alias("usual"))
    overall = seen.groupBy("location").agg(F.count(F.lit(1)).alias("n")).agg(F.max_by("location", F.struct("n", "location")))
    return txns.join(usual, "user_id", "left").select(
        "txn_id", "held_out", F.coalesce("usual", overall.scalar()).alias("predicted_location")
    )


def txn_location_prediction(spark: SparkSession, root: str) -> DataFrame:
    """The likely place of every transaction, learned without a tenth of them."""
    txns = tables.load(spark, root, "bank_txns")
    return predicted_locations(txns, F.pmod(F.xxhash64("txn_id"), F.lit(10)) == 0)
