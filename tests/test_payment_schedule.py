"""Billing rules checked on hand-written plan changes with known payments."""

import datetime as dt
from decimal import Decimal

from casework.plans.subscriptions.analyses import payment_schedule

D = dt.date.fromisoformat

CHANGES = [
    (1, 0, "2020-08-01"), (1, 1, "2020-08-08"),
    (2, 0, "2020-09-20"), (2, 3, "2020-09-27"),
    (13, 0, "2020-12-15"), (13, 1, "2020-12-22"), (13, 2, "2021-03-29"),
    (15, 0, "2020-03-17"), (15, 2, "2020-03-24"), (15, 4, "2020-04-29"),
    (16, 0, "2020-05-31"), (16, 1, "2020-06-07"), (16, 3, "2020-10-21"),
    (18, 0, "2020-07-06"), (18, 2, "2020-07-13"),
    (19, 0, "2020-06-22"), (19, 2, "2020-06-29"), (19, 3, "2020-08-29"),
    # repeated row: must not double the payments
    (19, 2, "2020-06-29"),
]

EXPECTED = """
1 1 2020-08-08 9.90 1
1 1 2020-09-08 9.90 2
1 1 2020-10-08 9.90 3
1 1 2020-11-08 9.90 4
1 1 2020-12-08 9.90 5
2 3 2020-09-27 199.00 1
13 1 2020-12-22 9.90 1
15 2 2020-03-24 19.90 1
15 2 2020-04-24 19.90 2
16 1 2020-06-07 9.90 1
16 1 2020-07-07 9.90 2
16 1 2020-08-07 9.90 3
16 1 2020-09-07 9.90 4
16 1 2020-10-07 9.90 5
16 3 2020-10-21 189.10 6
18 2 2020-07-13 19.90 1
18 2 2020-08-13 19.90 2
18 2 2020-09-13 19.90 3
18 2 2020-10-13 19.90 4
18 2 2020-11-13 19.90 5
18 2 2020-12-13 19.90 6
19 2 2020-06-29 19.90 1
19 2 2020-07-29 19.90 2
19 3 2020-08-29 199.00 3
"""


def _frame(spark, rows):
    return spark.createDataFrame([(c, p, D(s)) for c, p, s in rows],
                                 "customer_id bigint, plan_id int, start_date date")


def test_known_payments(spark):
    got = sorted((r.customer_id, r.plan_id, r.payment_date, r.amount, r.payment_order)
                 for r in payment_schedule(_frame(spark, CHANGES)).collect())
    exp = sorted((int(c), int(p), D(d), Decimal(a), int(o))
                 for c, p, d, a, o in (line.split() for line in EXPECTED.strip().splitlines()))
    assert got == exp


def test_month_end_start_clamps_without_drift(spark):
    rows = [(7, 0, "2020-01-24"), (7, 1, "2020-01-31"), (7, 4, "2020-05-31")]
    dates = sorted(r.payment_date for r in payment_schedule(_frame(spark, rows)).collect())
    # Payments fall on the 31st or the month's last day; churn on a billing date stops it.
    assert dates == [D("2020-01-31"), D("2020-02-29"), D("2020-03-31"), D("2020-04-30")]


def test_pro_to_annual_waits_for_billing_date(spark):
    rows = [(8, 2, "2020-01-10"), (8, 3, "2020-03-01")]
    got = sorted((r.payment_date, r.plan_id, r.amount)
                 for r in payment_schedule(_frame(spark, rows)).collect())
    assert got == [(D("2020-01-10"), 2, Decimal("19.90")), (D("2020-02-10"), 2, Decimal("19.90")),
                   (D("2020-03-10"), 3, Decimal("199.00"))]


def test_upgrade_on_basic_billing_date_has_no_credit(spark):
    rows = [(9, 1, "2020-01-05"), (9, 2, "2020-03-05")]
    got = sorted((r.payment_date, r.amount) for r in payment_schedule(_frame(spark, rows)).collect())
    assert got[:3] == [(D("2020-01-05"), Decimal("9.90")), (D("2020-02-05"), Decimal("9.90")),
                       (D("2020-03-05"), Decimal("19.90"))]
