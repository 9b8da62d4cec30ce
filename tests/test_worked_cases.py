"""Results worked out by hand on small made-up rows."""

import datetime as dt
import itertools
import random

from casework.operators.combos import count_pairs
from casework.plans.clickstream.analyses import (
    cart_recovery,
    daily_cookie_sketches,
    reach_by_period,
    visit_table,
)
from casework.plans.delivery.analyses import peak_load
from casework.plans.ledger.analyses import monthly_closing_balances, node_exposure
from casework.plans.subscriptions.analyses import plan_periods, validate_changes
from casework.plans.weekly.analyses import sales_outliers
from casework.sources.tables import SCHEMAS

D = dt.date.fromisoformat
T = dt.datetime.fromisoformat


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_peak_load_over_midnight_and_at_touching_ends(spark):
    trips = [(1, 7, "2020-01-01 23:50:00", "5km", "20 minutes", None),
             (2, 7, "2020-01-02 00:10:00", "5km", "10", ""),       # begins as the first ends
             (3, 8, "2020-01-02 00:05:00", "5km", "55mins", "null"),  # ends with the hour
             (4, 9, "2020-01-02 00:05:00", "5km", "0", None),
             (5, 9, "2020-01-02 00:05:00", None, None, "Customer Cancellation"),
             (6, 9, "2020-01-02 02:59:59", "1km", "121", None)]
    found = rows(peak_load(spark.createDataFrame(trips, SCHEMAS["runner_trips"])))
    assert found == [(T("2020-01-01T23:00"), 1, 1, 1), (T("2020-01-02T00:00"), 3, 2, 2),
                     (T("2020-01-02T02:00"), 1, 1, 1), (T("2020-01-02T03:00"), 1, 1, 1),
                     (T("2020-01-02T04:00"), 1, 1, 1), (T("2020-01-02T05:00"), 1, 1, 1)]


def test_exposure_counts_every_customer_once(spark):
    txns = spark.createDataFrame([
        (1, D("2020-01-05"), "deposit", 100), (1, D("2020-02-05"), "purchase", 150),
        (2, D("2020-01-31"), "deposit", 10), (3, D("2020-02-01"), "deposit", 5)],
        SCHEMAS["ledger_txns"])
    stays = spark.createDataFrame([
        (1, 1, 4, D("2019-01-01"), D("2020-02-29")), (1, 1, 3, D("2020-01-31"), D("2020-02-10")),
        (1, 1, 3, D("2020-01-31"), D("2020-02-10")), (1, 2, 1, D("2020-01-31"), D("2020-01-31")),
        (2, 1, 3, D("2020-01-01"), D("9999-12-31"))], SCHEMAS["node_stays"])
    found = rows(node_exposure(txns, stays))
    assert found == sorted([
        (D("2020-01-31"), 1, 3, 2, 110, 110), (D("2020-02-29"), 1, 4, 1, -50, 0),
        (D("2020-02-29"), 1, 3, 1, 10, 10), (D("2020-02-29"), None, None, 1, 5, 5)], key=repr)
    closing = monthly_closing_balances(txns).collect()
    assert sum(r[4] for r in found) == sum(r.closing_balance for r in closing)


def test_plan_periods_have_no_gaps(spark):
    changes = spark.createDataFrame([
        (1, 0, D("2020-01-01")), (1, 2, D("2020-01-08")), (1, 1, D("2020-01-08")),
        (1, 2, D("2020-02-01")), (1, 0, D("2020-01-01")), (2, 4, D("2020-05-05")),
        (None, 1, D("2020-01-01")), (3, 9, D("2020-01-01")), (3, 1, None)], SCHEMAS["plan_changes"])
    good, bad = validate_changes(changes)
    assert sorted(r.quarantine_reason for r in bad.collect()) == [
        "missing_customer_id", "missing_start_date", "unknown_plan"]
    assert rows(plan_periods(good)) == sorted([
        (1, 0, D("2020-01-01"), D("2020-01-07"), False), (1, 2, D("2020-01-08"), D("2020-01-31"), False),
        (1, 2, D("2020-02-01"), None, True), (2, 4, D("2020-05-05"), None, True)], key=repr)


def test_outliers_ignore_absent_weeks_and_the_exact_limit(spark):
    def weeks(region, sales):
        start = D("2020-01-06")
        return [(region, "Store", start + dt.timedelta(weeks=w), s) for w, s in sales.items()]

    clean = spark.createDataFrame(
        # Mean 2 and deviation 1: 4 lies on the limit, 5 beyond it.
        weeks("limit", {0: 1, 1: 3, 2: 2, 3: 4}) + weeks("beyond", {0: 1, 1: 3, 2: 2, 3: 5})
        # Week 0 is over 56 days old at week 9; weeks 3 to 8 are absent.
        + weeks("gap", {0: 1000, 1: 7, 2: 7, 9: 8}),
        "region string, platform string, week_date date, sales long")
    assert rows(sales_outliers(clean)) == sorted([
        ("beyond", "Store", D("2020-01-27"), 5, 3, 2.0, 1.0),
        ("gap", "Store", D("2020-03-09"), 8, 2, 7.0, 0.0)], key=repr)


def test_pairs_of_a_basket_in_blocks(spark):
    pick = random.Random(1)
    baskets = {b: {f"p{pick.randrange(60)}" for _ in range(pick.choice([1, 3, 40]))} for b in range(30)}
    items = spark.createDataFrame([(b, p) for b, ps in baskets.items() for p in ps],
                                  "txn_id int, prod_id string")
    expected = {}
    for products in baskets.values():
        for pair in itertools.combinations(sorted(products), 2):
            expected[pair] = expected.get(pair, 0) + 1
    for block in (4, 7, 256):
        found = {(r.i1, r.i2): r.baskets for r in count_pairs(items, "txn_id", "prod_id", block).collect()}
        assert found == expected


def test_cart_recovery_looks_past_late_arrivals(spark):
    def event(visit, cookie, page, kind, at):
        return visit, cookie, page, kind, 1, T(f"2020-01-{at:02d}T10:00")

    events = [event("v1", "c1", 3, 2, 1), event("v2", "c2", 3, 2, 2), event("v2", "c2", 34, 3, 2),
              event("v3", "c1", 3, 2, 5), event("v3", "c1", 3, 2, 5), event("v4", "c2", 3, 2, 4),
              event("v1", "c1", 4, 2, 1), event("v5", "c9", 3, 2, 9), event("v6", "c3", 4, 2, 1),
              event("v7", "c3", 4, 2, 1), event("v7", "c3", 34, 3, 3), event("v1", "c1", 1, 2, 1)]
    pages = [(3, "Crab", "Fish", 1), (4, "Tuna", "Fish", 2), (5, "Tuna again", "Fish", 2),
             (1, "Home", None, None), (34, "Done", None, None)]
    visitors = [(10, "c1", None), (10, "c2", None), (11, "c2", None), (12, "c3", None)]
    for order in (events, events[::-1]):
        found = cart_recovery(spark.createDataFrame(order, SCHEMAS["web_events"]),
                              spark.createDataFrame(visitors, SCHEMAS["web_visitors"]),
                              spark.createDataFrame(pages, SCHEMAS["site_pages"]))
        assert rows(found) == [(10, 1, "Crab", 2, T("2020-01-05T10:00")),
                               (10, 2, "Tuna", 1, T("2020-01-01T10:00"))]


def test_reach_counts_a_cookie_once_a_period(spark):
    days = {"2020-01-31": range(4000), "2020-02-01": range(2000, 5000), "2020-02-03": range(10)}
    events = spark.createDataFrame(
        [("v", f"c{c}", 1, 1, 1, T(f"{day}T23:59:59")) for day, cookies in days.items()
         for c in cookies], SCHEMAS["web_events"])
    found = {(r.period, str(r.period_start)): r.cookies
             for r in reach_by_period(daily_cookie_sketches(events)).collect()}
    expected = {("day", "2020-01-31"): 4000, ("day", "2020-02-01"): 3000, ("day", "2020-02-03"): 10,
                ("week", "2020-01-27"): 5000, ("week", "2020-02-03"): 10,
                ("month", "2020-01-01"): 4000, ("month", "2020-02-01"): 3010}
    assert found.keys() == expected.keys()
    for key, exact in expected.items():
        assert abs(found[key] - exact) <= 0.05 * exact, key


def test_cart_products_of_one_moment_keep_cookie_and_page_order(spark):
    at = T("2020-01-01T10:00")
    events = [("v", "c2", 3, 2, 1, at), ("v", "c1", 4, 2, 1, at), ("v", "c1", 3, 2, 1, at),
              ("v", "c1", 5, 2, 0, at)]
    pages = [(3, "Zander", "Fish", 1), (4, "Crab", "Fish", 2), (5, "Tuna", "Fish", 3)]
    found = visit_table(
        spark.createDataFrame(events, SCHEMAS["web_events"]),
        spark.createDataFrame([], SCHEMAS["web_visitors"]),
        spark.createDataFrame(pages, SCHEMAS["site_pages"]),
        spark.createDataFrame([(1, "1-2", "none", at, at)], SCHEMAS["ad_campaigns"])).first()
    assert found.cart_products == "Tuna, Zander, Crab, Zander"
