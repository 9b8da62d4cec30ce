"""Cases where a plausible shortcut gives a different answer than the stated rule.

All rows are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

from casework.plans.clickstream import analyses as C
from casework.plans.delivery import analyses as D
from casework.plans.retail import analyses as R
from casework.plans.subscriptions import analyses as S

EV = ("visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, "
      "event_time timestamp_ntz")
T = dt.datetime(2020, 1, 5, 10, 0)


def pages(spark):
    return spark.createDataFrame([(1, "Home", None, None), (10, "Salmon", "Fish", 7),
                                  (33, "Checkout", None, None)],
                                 "page_id int, page_name string, product_category string, product_id int")


def test_cancelled_orders_are_not_delivered(spark):
    lines = spark.createDataFrame([(1, 9, 1, None, None, T), (2, 9, 1, None, None, T)],
                                  "order_id bigint, customer_id bigint, pizza_id int, exclusions string, "
                                  "extras string, order_time timestamp_ntz")
    trips = spark.createDataFrame([(1, 5, None, None, None, "null"),
                                   (2, 5, None, None, None, "Restaurant Cancellation")],
                                  "order_id bigint, runner_id bigint, pickup_time string, "
                                  "distance string, duration string, cancellation string")
    assert [tuple(r) for r in D.delivered_by_pizza(lines, trips).collect()] == [(1, "Meatlovers", 1)]


def test_plan_mix_uses_the_plan_in_force(spark):
    subs = spark.createDataFrame([(1, 0, dt.date(2020, 12, 1)), (1, 1, dt.date(2020, 12, 8)),
                                  (2, 2, dt.date(2020, 12, 31))],
                                 "customer_id bigint, plan_id int, start_date date")
    mix = {r.plan_id: (r.customers, r.pct) for r in S.plan_mix_as_of(subs).collect()}
    assert mix[1] == (1, Decimal("50.0")) and mix[2] == (1, Decimal("50.0"))
    assert mix[0] == (0, Decimal("0.0")) and len(mix) == 5


def test_days_to_annual_band_of_day_zero_and_thirty(spark):
    subs = spark.createDataFrame([(1, 3, dt.date(2020, 1, 1)), (2, 0, dt.date(2020, 1, 1)),
                                  (2, 3, dt.date(2020, 1, 31)), (3, 0, dt.date(2020, 1, 1)),
                                  (3, 3, dt.date(2020, 2, 1))],
                                 "customer_id bigint, plan_id int, start_date date")
    bands = {r.band: (r.band_label, r.customers) for r in S.days_to_annual_bands(subs).collect()}
    assert bands == {1: ("0-30", 2), 2: ("31-60", 1)}


def test_cart_adds_are_counted_from_cart_events(spark):
    ev = spark.createDataFrame([("v", "c", 10, 1, 1, T), ("v", "c", 10, 2, 2, T),
                                ("v", "c", 10, 2, 3, T)], EV)
    row = C.product_funnel(ev, pages(spark)).first()
    assert (row.views, row.cart_adds, row.abandoned, row.purchased) == (1, 2, 2, 0)


def test_conversion_pairs_ignore_non_product_pages(spark):
    ev = spark.createDataFrame([("v", "c", 1, 1, 1, T), ("v", "c", 10, 1, 2, T),
                                ("v", "c", 10, 2, 3, T), ("v", "c", 34, 3, 4, T)], EV)
    r = C.funnel_conversion_rates(ev, pages(spark)).first()
    assert (r.viewed_pairs, r.carted_pairs, r.purchased_pairs) == (1, 1, 1)


def test_visit_counts_events_not_pages(spark):
    ev = spark.createDataFrame([("v", "c", 10, 1, 1, T), ("v", "c", 10, 1, 2, T),
                                ("v", "c", 10, 4, 3, T), ("v", "c", 10, 5, 4, T)], EV)
    camps = spark.createDataFrame([(1, "1-9", "A", dt.datetime(2020, 1, 1), dt.datetime(2020, 1, 5)),
                                   (2, "1-9", "B", dt.datetime(2020, 1, 4), dt.datetime(2020, 1, 9))],
                                  "campaign_id int, products string, campaign_name string, "
                                  "start_date timestamp_ntz, end_date timestamp_ntz")
    users = spark.createDataFrame([(7, "c", T)], "user_id bigint, cookie_id string, start_date timestamp_ntz")
    r = C.visit_table(ev, users, pages(spark), camps).first()
    assert (r.page_views, r.impressions, r.clicks, r.campaign_name, r.user_id) == (2, 1, 1, "B", 7)


def test_discount_is_a_share_of_price_times_quantity(spark):
    lines = spark.createDataFrame([("p1", 2, Decimal("10.00"), 10, True, "t1", T)],
                                  "prod_id string, qty int, price decimal(12,2), discount int, "
                                  "member boolean, txn_id string, start_txn_time timestamp_ntz")
    m = R.headline_metrics(lines).first()
    assert (m.gross_revenue, m.total_discount, m.net_revenue) == (
        Decimal("20.00"), Decimal("2.00"), Decimal("18.00"))


def test_top_products_do_not_repeat_across_discounts(spark):
    rows = [("p1", 1, Decimal("10.00"), d, True, f"t{d}", T) for d in (0, 5, 10)] + \
           [("p2", 1, Decimal("25.00"), 0, True, "t9", T)]
    lines = spark.createDataFrame(rows, "prod_id string, qty int, price decimal(12,2), discount int, "
                                        "member boolean, txn_id string, start_txn_time timestamp_ntz")
    tree = spark.createDataFrame([], "id bigint, parent_id bigint, level_text string, level_name string, "
                                     "product_id string, price decimal(12,2)")
    got = [(r.prod_id, r.gross_revenue) for r in R.top_products(lines, tree).orderBy("product_rank").collect()]
    assert got == [("p1", Decimal("30.00")), ("p2", Decimal("25.00"))]
