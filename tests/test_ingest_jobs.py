"""Table-building jobs on the small table copy with nulls and repeated rows."""

import glob
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from casework.plans.clickstream import jobs as click
from casework.plans.ledger import jobs as ledger
from casework.plans.retail import jobs as retail
from casework.plans.weekly import jobs as weekly


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _runs(out):
    """Run folders of a job's output, oldest first."""
    return sorted(glob.glob(os.path.join(out, "run-*")))


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _count(path):
    return duckdb.connect().execute(f"SELECT count(*) FROM read_parquet('{path}')").fetchall()[0][0]


def test_web_events_ingest(spark, odd, tmp_path):
    out = str(tmp_path / "events")
    first_rows = _rows(click.ingest_web_events(spark, odd, out_dir=out))
    first = click.ingest_web_events(spark, odd, out_dir=out)
    assert _rows(first) == first_rows
    assert len(_runs(out)) == 2
    run = _runs(out)[-1]
    good = first.count()
    bad = spark.read.parquet(f"{run}/quarantine")
    raw = spark.read.parquet(os.path.join(odd, "web_events.parquet"))
    assert good == raw.dropDuplicates().count() - bad.dropDuplicates(
        [c for c in raw.columns]).count()
    assert first.where(F.col("page_id").isNull() | ~F.col("event_type").between(1, 5)).count() == 0
    assert set(r.quarantine_reason for r in bad.collect()) <= {
        "missing_page_id", "unknown_page_id", "bad_event_type", "bad_sequence_number",
        "missing_event_time"}
    assert any(p.startswith("event_date=") for p in os.listdir(f"{run}/table"))


def test_ledger_ingest_keeps_every_good_row(spark, odd, tmp_path):
    out = str(tmp_path / "ledger")
    table = ledger.ingest_ledger_txns(spark, odd, out_dir=out)
    raw = spark.read.parquet(os.path.join(odd, "ledger_txns.parquet"))
    bad = spark.read.parquet(f"{_runs(out)[-1]}/quarantine")
    assert table.count() + bad.count() == raw.count()
    assert table.where(F.col("signed_amount") != F.when(
        F.col("txn_type") == "deposit", F.col("txn_amount")).otherwise(-F.col("txn_amount"))).count() == 0


def test_basket_ingest(spark, odd, tmp_path):
    out = str(tmp_path / "basket")
    table = retail.ingest_basket_lines(spark, odd, out_dir=out)
    raw = spark.read.parquet(os.path.join(odd, "basket_lines.parquet"))
    bad = spark.read.parquet(f"{_runs(out)[-1]}/quarantine")
    assert table.count() + bad.count() == raw.count()
    assert "unknown_product" in {r.quarantine_reason for r in bad.collect()}
    assert table.where(F.col("net") != F.col("gross") - F.col("discount_amount")).count() == 0


def test_node_stays_ingest(spark, odd, tmp_path):
    out = str(tmp_path / "stays")
    table = ledger.ingest_node_stays(spark, odd, out_dir=out)
    assert table.where("is_open AND end_date IS NOT NULL").count() == 0
    assert table.where("NOT is_open AND stay_days < 1").count() == 0
    assert table.where("is_open").count() > 0


def test_weekly_clean_and_quarantine(spark, odd, tmp_path):
    out = str(tmp_path / "weekly")
    table = weekly.clean_weekly_sales(spark, odd, out_dir=out)
    raw_n = _count(os.path.join(odd, "mart_weekly.parquet"))
    bad_n = spark.read.parquet(f"{_runs(out)[-1]}/quarantine").count()
    assert table.count() + bad_n == raw_n
    assert table.where("segment IS NULL").count() == 0


def test_approx_daily_cookies_within_five_percent(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    approx = {r.event_date: r.cookies for r in click.approx_daily_cookies(spark, d).collect()}
    exact = dict(duckdb.connect().execute(
        f"SELECT CAST(event_time AS DATE), count(DISTINCT cookie_id) "
        f"FROM read_parquet('{d}/web_events.parquet') GROUP BY 1").fetchall())
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_flatten_tree_any_depth(spark):
    from casework.plans.retail.analyses import flatten_product_tree
    tree = spark.createDataFrame([
        (1, None, "Outerwear", "Category", None, None),
        (2, 1, "Winter", "Season", None, None),           # an extra level between
        (3, 2, "Parka", "Segment", None, None),
        (4, 3, "Slate", "Style", "abc123", 10.0),
        (5, None, "Loose", "Style", "zzz999", 5.0),       # no ancestors
    ], "id bigint, parent_id bigint, level_text string, level_name string, product_id string, "
       "price double").withColumn("price", F.col("price").cast("decimal(12,2)"))
    rows = {r.style_id: r for r in flatten_product_tree(tree).collect()}
    assert rows[4].product_name == "Slate Parka - Outerwear"
    assert (rows[4].segment_id, rows[4].category_id) == (3, 1)
    assert rows[5].product_name is None and rows[5].segment_id is None
