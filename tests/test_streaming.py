"""Streaming jobs: restarts, late copies and re-sent batches give the batch answer."""

import datetime as dt
from pathlib import Path

from casework.plans.versions import read_current
from casework.streaming.account_balances import (
    account_balances,
    compact_balances,
    start_account_balances,
)
from casework.streaming.page_activity import page_activity, read_page_activity, start_page_activity
from casework.streaming.plan_upsert import compact_plans, current_plans, start_plan_upsert

EVENTS_DDL = ("visit_id string, cookie_id string, page_id int, event_type int, "
              "sequence_number int, event_time timestamp_ntz")


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, x if x is not None else 0) for x in r))


def _events(hour):
    t = dt.datetime(2020, 1, 1, hour, 5)
    return [("v1", "c1", 3, 1, 1, t), ("v1", "c1", 3, 2, 2, t), ("v2", "c2", None, 1, 1, t),
            ("v2", "c2", 34, 3, 2, t), ("v3", "c3", 3, 4, 1, t)]


def test_page_activity_restart_and_late_replays(spark, tmp_path):
    land = tmp_path / "land"
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    first, second = _events(10), _events(11)
    spark.createDataFrame(first, EVENTS_DDL).coalesce(1).write.parquet(str(land / "a"))
    start_page_activity(spark, str(land / "*"), table, ck).awaitTermination()
    # After a stop: new events, a late hour-10 event, and a replay of an already-seen row.
    late = [("v9", "c9", 3, 1, 1, dt.datetime(2020, 1, 1, 10, 59))]
    spark.createDataFrame(second + late + first[:1], EVENTS_DDL).coalesce(1).write.parquet(
        str(land / "b"))
    start_page_activity(spark, str(land / "*"), table, ck).awaitTermination()
    got = _sorted(tuple(r) for r in read_page_activity(spark, table).collect())
    everything = spark.createDataFrame(first + second + late + first[:1], EVENTS_DDL)
    want = _sorted(tuple(r) for r in page_activity(everything.dropDuplicates()).collect())
    assert got == want
    assert (3, dt.datetime(2020, 1, 1, 10, 0), 2, 1, 0) in got


def test_plan_upsert_is_idempotent(spark, tmp_path):
    land = tmp_path / "land"
    table, ck = str(tmp_path / "table"), str(tmp_path / "ck")
    ddl = "customer_id bigint, plan_id int, start_date date"
    b1 = [(1, 0, dt.date(2020, 1, 1)), (1, 1, dt.date(2020, 1, 8)), (2, 0, dt.date(2020, 2, 1))]
    b2 = [(2, 2, dt.date(2020, 2, 8)), (1, 4, dt.date(2020, 3, 1)), (3, 0, dt.date(2020, 3, 1)),
          (3, 4, dt.date(2020, 3, 1))]

    def arrive(rows, name):
        """The stored table, read as it is, after these rows have come in."""
        spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(str(land / name))
        start_plan_upsert(spark, str(land / "*"), table, ck).awaitTermination()
        compact_plans(spark, table)
        return sorted(tuple(r) for r in read_current(spark, table).collect())

    before = arrive(b1, "b1")
    # Re-sent first batch under a new file name: nothing may change.
    assert arrive(b1, "b1_again") == before
    got = arrive(b2, "b2")
    want = sorted(tuple(r) for r in current_plans(spark.createDataFrame(b1 + b1 + b2, ddl)).collect())
    assert got == want
    assert (3, 4, dt.date(2020, 3, 1), dt.date(2020, 3, 1), 2) in got


def test_balances_survive_a_stop_between_write_and_checkpoint(spark, tmp_path):
    land, table, ck = tmp_path / "land", str(tmp_path / "table"), str(tmp_path / "ck")
    ddl = "customer_id bigint, txn_date date, txn_type string, txn_amount int"
    day = dt.date(2020, 2, 1)
    # Made-up transactions: an equal pair, other types, and a late one in the second file.
    first = [(1, day, "deposit", 50), (1, day, "deposit", 50), (2, day, "purchase", 30),
             (3, day, None, 9), (3, day, "refund", 9)]
    second = [(1, dt.date(2020, 1, 1), "withdrawal", 70), (2, dt.date(2020, 3, 1), "deposit", 1)]

    def run():
        start_account_balances(spark, str(land / "*"), table, ck).awaitTermination()
        compact_balances(spark, table)
        return sorted(tuple(r) for r in read_current(spark, table).collect())

    spark.createDataFrame(first, ddl).coalesce(1).write.parquet(str(land / "a"))
    assert run() == [(1, 100, 2, day), (2, -30, 1, day), (3, 0, 2, day)]
    spark.createDataFrame(second, ddl).coalesce(1).write.parquet(str(land / "b"))
    after = [(1, 30, 3, day), (2, -29, 2, dt.date(2020, 3, 1)), (3, 0, 2, day)]
    assert run() == after
    # Forget that the last batch was finished, as if the job had stopped right after its write.
    commits = Path(ck) / "commits"
    last = max((p for p in commits.iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
    last.unlink()
    (commits / f".{last.name}.crc").unlink(missing_ok=True)
    assert run() == after
    want = account_balances(spark.createDataFrame(first + second, ddl)).collect()
    assert sorted(map(tuple, want)) == after
