"""Properties every result must keep on real tables."""

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from casework.plans.clickstream import jobs as click
from casework.plans.ledger import jobs as ledger
from casework.plans.retail import jobs as retail
from casework.plans.subscriptions import jobs as subs
from casework.plans.weekly import jobs as weekly


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.01")


def test_shares_sum_to_100(spark, sf):
    per_month = weekly.platform_share(spark, sf).groupBy("month_number").agg(
        F.sum("pct").alias("s"), F.count(F.lit(1)).alias("n")).collect()
    for r in per_month:
        assert abs(r.s - Decimal(100)) <= Decimal("0.005") * r.n
    cat = retail.category_share(spark, sf).agg(F.sum("pct"), F.count(F.lit(1))).first()
    assert abs(cat[0] - Decimal(100)) <= Decimal("0.005") * cat[1]


def test_cart_adds_split_into_abandoned_and_purchased(spark, sf):
    f = click.product_funnel(spark, sf)
    assert f.where(F.col("cart_adds") != F.col("abandoned") + F.col("purchased")).count() == 0
    assert f.where("views < 0 OR abandoned < 0").count() == 0


def test_last_closing_balance_is_signed_total(spark, sf, tmp_path):
    closing = ledger.monthly_closing_balances(spark, sf, out_dir=str(tmp_path / "c"))
    last = closing.groupBy("customer_id").agg(F.max_by("closing_balance", "month_end").alias("b"))
    txns = spark.read.parquet(os.path.join(sf, "ledger_txns.parquet"))
    signed = F.when(F.col("txn_type") == "deposit", F.col("txn_amount")).when(
        F.col("txn_type").isin("purchase", "withdrawal"), -F.col("txn_amount")).otherwise(0)
    total = txns.groupBy("customer_id").agg(F.sum(signed).alias("t"))
    assert last.join(total, "customer_id").where("b != t").count() == 0
    assert last.count() == total.count()


def test_no_payment_on_or_after_churn(spark, sf, tmp_path):
    pays = subs.payment_schedule(spark, sf, out_dir=str(tmp_path / "p"))
    churn = spark.read.parquet(os.path.join(sf, "plan_changes.parquet")).where("plan_id = 4") \
        .groupBy("customer_id").agg(F.min("start_date").alias("churned"))
    assert pays.join(churn, "customer_id").where("payment_date >= churned").count() == 0
    assert pays.where("amount <= 0").count() == 0


@pytest.mark.parametrize("job", [click.product_funnel, retail.segment_share_of_category,
                                 ledger.reallocation_percentiles, subs.churn_after_trial])
def test_partition_count_changes_nothing(spark, sf, job):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "3")
        a = sorted(map(tuple, job(spark, sf).collect()), key=str)
        spark.conf.set(key, "23")
        b = sorted(map(tuple, job(spark, sf).collect()), key=str)
    finally:
        spark.conf.set(key, before)
    assert a == b
