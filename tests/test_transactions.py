import datetime as dt

import pytest
from pyspark.sql import functions as F

from quillon.operators import layout
from quillon.plans import transactions as tx
from tests.oracle import assert_same, duck

T0 = dt.datetime(2024, 3, 1)


@pytest.mark.parametrize(
    "fn,sql",
    [
        (tx.txn_running_total, tx.RUNNING_TOTAL_SQL),
        (tx.txn_remaining_total, tx.REMAINING_TOTAL_SQL),
        (tx.txn_next_pair_sum, tx.NEXT_PAIR_SUM_SQL),
        (tx.txn_user_24h_sum, tx.USER_24H_SUM_SQL),
        (tx.txn_moving_avg_7d, tx.MOVING_AVG_7D_SQL),
        (tx.txn_stats_by_type, tx.STATS_BY_TYPE_SQL),
        (tx.txn_user_centered, tx.USER_CENTERED_SQL),
        (tx.txn_amount_anomalies, tx.AMOUNT_ANOMALIES_SQL),
        (tx.txn_type_index, tx.TYPE_INDEX_SQL),
        (tx.txn_feature_screening, tx.FEATURE_SCREENING_SQL),
        (tx.txn_clustered_layout, tx.CLUSTERED_LAYOUT_SQL),
    ],
)
def test_match_sql(spark, sf001, fn, sql):
    assert_same(fn(spark, sf001), duck(sf001), sql)


def test_places_are_predicted_from_other_rows(spark, sf001):
    got = tx.txn_location_prediction(spark, sf001).persist()
    txns = tx.tables.load(spark, sf001, "bank_txns")
    held = got.where("held_out")
    assert 0.05 < held.count() / txns.count() < 0.15 and got.where("predicted_location is null").count() == 0
    known = held.join(txns, "txn_id").where("location is not null")
    right = known.where("location = predicted_location").count() / known.count()
    most_frequent = txns.groupBy("location").count().agg(F.max("count")).first()[0] / txns.count()
    assert right > most_frequent
    hidden = txns.withColumn("location", F.when(F.pmod(F.xxhash64("txn_id"), F.lit(10)) == 0, "nowhere").otherwise(F.col("location")))
    again = tx.predicted_locations(hidden, F.pmod(F.xxhash64("txn_id"), F.lit(10)) == 0)
    assert again.exceptAll(got).count() == 0


def test_odd_rows_match_sql(spark, data_root):
    odd = f"{data_root}/odd"
    con = duck(odd)
    for fn, sql in [(tx.txn_running_total, tx.RUNNING_TOTAL_SQL), (tx.txn_next_pair_sum, tx.NEXT_PAIR_SUM_SQL),
                    (tx.txn_user_24h_sum, tx.USER_24H_SUM_SQL), (tx.txn_remaining_total, tx.REMAINING_TOTAL_SQL)]:
        assert_same(fn(spark, odd), con, sql)


def _ts(day, hour=0, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def test_percentiles_within_rank_error(spark, sf001):
    got = {r.txn_type: r for r in tx.txn_amount_percentiles_approx(spark, sf001).collect()}
    amounts = {}
    for r in tx.load_txns(spark, sf001).filter(F.col("amount").isNotNull()).select("txn_type", "amount").collect():
        amounts.setdefault(r.txn_type, []).append(r.amount)
    assert set(got) == set(amounts)
    for t, vals in amounts.items():
        for q, v in [(0.5, got[t].p50), (0.9, got[t].p90), (0.99, got[t].p99)]:
            share = sum(1 for x in vals if x <= v) / len(vals)
            assert abs(share - q) <= 0.01 + 1 / len(vals)


def test_split_hash_and_sample(spark, sf001):
    split = tx.txn_train_test_split(spark, sf001)
    again = tx.txn_train_test_split(spark, sf001).orderBy(F.rand(3))
    assert sorted(split.collect()) == sorted(again.collect())
    test_share = split.filter("split = 'test'").count() / split.count()
    assert 0.06 < test_share < 0.14
    buckets = tx.merchant_hash_bucket(spark, sf001).collect()
    assert all(0 <= r.bucket < 8 for r in buckets)
    assert len({r.merchant_cat for r in buckets}) == len(buckets)
    sample = tx.txn_masked_sample(spark, sf001)
    users = tx.load_txns(spark, sf001).select("user_id").distinct().count()
    keys = sample.select("user_key").distinct().count()
    assert 0.05 * users < keys < 0.15 * users
    assert sample.filter(F.length("user_key") != 64).count() == 0


def test_shards_and_orc(spark, sf001, tmp_path):
    txns = tx.load_txns(spark, sf001)
    month = F.date_format(tx.utc_date(F.col("txn_ts")), "yyyyMM")
    for (m,) in txns.select(month).distinct().collect():
        txns.filter(month == m).write.parquet(str(tmp_path / f"txns_{m}"))
    assert_same(tx.shard_counts(spark, str(tmp_path), "txns_", "202402", "202403"), duck(sf001), tx.SHARD_COUNTS_FEB_MAR_2024_SQL)
    assert tx.shard_counts(spark, str(tmp_path), "txns_", "203001", "203002").count() == 0
    txns.write.orc(str(tmp_path / "orc"))
    assert_same(tx.orc_counts_by_type(spark, str(tmp_path / "orc")), duck(sf001), tx.COUNTS_BY_TYPE_SQL)


def test_clustered_files_sorted(spark, sf001):
    df = tx.txn_clustered_layout(spark, sf001)
    per_file = df.select(F.input_file_name().alias("f"), "user_id", "txn_date")
    files = per_file.groupBy("f").agg(F.countDistinct("txn_date").alias("days")).collect()
    assert all(r.days == 1 for r in files)
    for r in per_file.select("f").distinct().limit(5).collect():
        users = [x.user_id for x in spark.read.parquet(r.f).select("user_id").collect()]
        assert users == sorted(users)


def test_groups_of_outliers_are_found(spark):
    """Made-up amounts: a tenth of one user's are alike and far off, which widens the deviation so much
    that they lie within three of them."""
    usual = [(i, 1, 50.0 + i % 40, T0) for i in range(180)]
    planted = [(1000 + i, 1, 5000.0 + i, T0) for i in range(20)]
    few, flat = [(2000 + i, 2, float(10**i), T0) for i in range(5)], [(3000 + i, 3, 7.0 if i else 9.0, T0) for i in range(20)]
    df = spark.createDataFrame([*usual, *planted, *few, *flat, (4000, 1, None, T0)], "txn_id long, user_id long, amount double, txn_ts timestamp")
    later = df.withColumn("txn_ts", F.timestamp_seconds(1_709_251_200 + F.col("txn_id") * 86_400))
    for rows in (df, later):
        got = {r.txn_id for r in tx.outlying_amounts(rows, tx.daily_amounts(rows)).collect()}
        assert got == {t[0] for t in planted}
    assert tx.amount_anomalies(df).where("user_id = 1").count() == 0


def test_filters_on_either_column_skip_most_files(spark, sf001):
    ranges = tx.txn_two_way_layout(spark, sf001).collect()
    txns = tx.load_txns(spark, sf001)
    assert sum(r.rows for r in ranges) == txns.count() and len(ranges) > 40
    for column in ("user_id", "amount"):
        share = []
        for value in [r[0] for r in txns.where(f"{column} is not null").select(column).orderBy("txn_id").limit(50).collect()]:
            share.append(sum(r[f"least_{column}"] is not None and r[f"least_{column}"] <= value <= r[f"most_{column}"] for r in ranges) / len(ranges))
        assert sum(share) / len(share) < 0.3


def test_curve_with_nulls_and_one_value(spark, tmp_path):
    df = spark.createDataFrame([(None, 1.0), (3, None), (3, 2.0), (None, None)], "a long, b double")
    layout.write_along_curve(df, f"{tmp_path}/some", ["a", "b"], files=3)
    assert spark.read.parquet(f"{tmp_path}/some").exceptAll(df).count() == 0 and spark.read.parquet(f"{tmp_path}/some").count() == 4
    layout.write_along_curve(df.limit(0), f"{tmp_path}/none", ["a", "b"], files=3)
    assert spark.read.parquet(f"{tmp_path}/none").count() == 0
