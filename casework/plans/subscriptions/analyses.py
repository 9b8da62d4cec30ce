"""Subscription analyses over a plan-change log.

Each row starts a plan (0 trial, 1 basic monthly, 2 pro monthly, 3 pro annual,
4 churn) that holds until the customer's next row. Rows are deduplicated, and
a customer's rows are ordered by start date, then plan id.

Per-customer order (previous/next plan) comes from ranks of a range-partitioned
sort (``operators.sequence``); totals over customers are ordinary aggregations. Month series are generated per customer
interval with ``sequence`` rather than by joining to a calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.numeric import round_ratio
from casework.operators.sequence import rank_within_keys
from casework.operators.sequence import with_neighbours as ordered_neighbours
from casework.operators.spine import month_range
from casework.operators.strings import ordered_join
from casework.operators.shares import share_of_total
from casework.sources.sinks import split_quarantine

TRIAL, BASIC, PRO, ANNUAL, CHURN = 0, 1, 2, 3, 4
# Plan names by plan_id.
PLAN_NAMES = {0: "trial", 1: "basic monthly", 2: "pro monthly", 3: "pro annual", 4: "churn"}
# Prices of paid plans, by plan_id.
PLAN_PRICES = {1: "9.90", 2: "19.90", 3: "199.00"}


def plan_name(c: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in sorted(PLAN_NAMES.items()) for x in kv])
    return m[c]


def plan_price(c: Column) -> Column:
    m = F.create_map(*[x for k, v in sorted(PLAN_PRICES.items())
                       for x in (F.lit(k), F.lit(v).cast("decimal(5,2)"))])
    return m[c]


def distinct_changes(subs: DataFrame) -> DataFrame:
    return subs.dropDuplicates()


def with_neighbours(subs: DataFrame) -> DataFrame:
    """Distinct rows with the previous and next plan, and the next start date.

    Neighbours come from ranks of a range-partitioned sort joined on
    (customer, rank), so one customer with a very long history is not
    processed in a single task.
    """
    n = ordered_neighbours(distinct_changes(subs), ["customer_id"], ["start_date", "plan_id"],
                           ["plan_id", "start_date"])
    return n.select("customer_id", "plan_id", "start_date",
                    F.col("prev_plan_id").alias("prev_plan"), F.col("next_plan_id").alias("next_plan"),
                    F.col("next_start_date").alias("next_start"))


def customer_journeys(subs: DataFrame) -> DataFrame:
    d = distinct_changes(subs)
    return d.groupBy("customer_id").agg(
        ordered_join([F.col("start_date"), F.col("plan_id")],
                     F.coalesce(plan_name(F.col("plan_id")), F.col("plan_id").cast("string")),
                     " > ").alias("journey"),
        F.min("start_date").alias("first_start"),
        F.max(F.struct("start_date", "plan_id")).getField("plan_id").alias("last_plan_id"),
        F.count(F.lit(1)).cast("int").alias("steps"))


def churn_rate(subs: DataFrame) -> DataFrame:
    per = subs.groupBy("customer_id").agg(F.max((F.col("plan_id") == CHURN).cast("int")).alias("c"))
    t = per.agg(F.count(F.lit(1)).alias("customers"), F.sum("c").alias("churned"))
    return t.select(F.col("customers").cast("bigint"),
                    F.coalesce(F.col("churned"), F.lit(0)).cast("bigint").alias("churned"),
                    round_ratio(F.coalesce(F.col("churned"), F.lit(0)), "customers", 1, 100, 4)
                    .alias("churn_pct"))


def monthly_trial_starts(subs: DataFrame) -> DataFrame:
    t = subs.where(F.col("plan_id") == TRIAL).select("customer_id", "start_date").distinct()
    return t.groupBy(F.trunc("start_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("trials"))


def plan_starts_after_year(subs: DataFrame, year: int = 2020) -> DataFrame:
    d = distinct_changes(subs).where(F.col("start_date") >= F.make_date(F.lit(year + 1),
                                                                          F.lit(1), F.lit(1)))
    return d.groupBy("plan_id").agg(F.count(F.lit(1)).cast("bigint").alias("starts")).select(
        "plan_id", plan_name(F.col("plan_id")).alias("plan_name"), "starts")


def churn_after_trial(subs: DataFrame) -> DataFrame:
    n = with_neighbours(subs)
    per = n.groupBy("customer_id").agg(F.max(
        ((F.col("plan_id") == TRIAL) & (F.col("next_plan") == CHURN)).cast("int")).alias("c"))
    t = per.agg(F.count(F.lit(1)).alias("all"), F.sum("c").alias("c"))
    c = F.coalesce(F.col("c"), F.lit(0))
    return t.select(c.cast("bigint").alias("churned_after_trial"),
                    round_ratio(c, "all", 0, 100).cast("bigint").alias("pct"))


def plans_after_trial(subs: DataFrame) -> DataFrame:
    n = with_neighbours(subs).where(F.col("plan_id") == TRIAL)
    first_trial = n.groupBy("customer_id").agg(
        F.min(F.struct("start_date", "next_plan")).getField("next_plan").alias("next_plan_id"))
    per = first_trial.groupBy("next_plan_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("customers"))
    return share_of_total(per, "customers", "pct", 1, 4).select("next_plan_id", "customers", "pct")


def plan_at(subs: DataFrame, as_of: Column) -> DataFrame:
    """Each customer's plan on a date: the latest row on or before it."""
    d = subs.where(F.col("start_date") <= as_of)
    return d.groupBy("customer_id").agg(
        F.max(F.struct("start_date", "plan_id")).getField("plan_id").alias("plan_id"))


def plan_mix_as_of(subs: DataFrame, as_of: str = "2020-12-31") -> DataFrame:
    spark = subs.sparkSession
    current = plan_at(subs, F.to_date(F.lit(as_of)))
    per = current.groupBy("plan_id").agg(F.count(F.lit(1)).alias("n"))
    plans = spark.range(0, 5).select(F.col("id").cast("int").alias("plan_id"))
    out = plans.join(F.broadcast(per), "plan_id", "left").select(
        "plan_id", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("customers"))
    return share_of_total(out, "customers", "pct", 1, 4,
                          total_df=current.agg(F.count(F.lit(1)).alias("_total")))


def _starts_in(year: int) -> Column:
    """Whether a plan starts in the year, as a date range that reaches the scan."""
    return F.col("start_date").between(dt.date(year, 1, 1), dt.date(year, 12, 31))


def annual_upgrades(subs: DataFrame, year: int = 2020) -> DataFrame:
    d = subs.where((F.col("plan_id") == ANNUAL) & _starts_in(year))
    return d.agg(F.count_distinct("customer_id").cast("bigint").alias("customers"))


def days_to_annual(subs: DataFrame) -> DataFrame:
    per = subs.groupBy("customer_id").agg(
        F.min("start_date").alias("first"),
        F.min(F.when(F.col("plan_id") == ANNUAL, F.col("start_date"))).alias("annual"))
    return per.where(F.col("annual").isNotNull()).select(
        "customer_id", F.datediff("annual", "first").alias("days"))


def days_to_annual_stats(subs: DataFrame) -> DataFrame:
    t = days_to_annual(subs).agg(F.count(F.lit(1)).alias("customers"), F.sum("days").alias("s"),
                                 F.min("days").alias("min_days"), F.max("days").alias("max_days"))
    return t.select(F.col("customers").cast("bigint"),
                    round_ratio("s", "customers", 0, 1).cast("bigint").alias("avg_days"),
                    F.col("min_days").cast("int"), F.col("max_days").cast("int"))


def days_to_annual_bands(subs: DataFrame, width: int = 30) -> DataFrame:
    d = days_to_annual(subs).withColumn(
        "band", F.greatest(F.lit(1), F.ceil(F.col("days") / width)).cast("int"))
    per = d.groupBy("band").agg(F.count(F.lit(1)).alias("customers"), F.sum("days").alias("s"))
    label = F.when(F.col("band") == 1, F.lit(f"0-{width}")).otherwise(F.concat(
        ((F.col("band") - 1) * width + 1).cast("string"), F.lit("-"),
        (F.col("band") * width).cast("string")))
    return per.select("band", label.alias("band_label"), F.col("customers").cast("bigint"),
                      round_ratio("s", "customers", 2, 1, 10).alias("avg_days"))


def downgrades(subs: DataFrame, year: int = 2020) -> DataFrame:
    n = with_neighbours(subs)
    d = n.where((F.col("plan_id") == BASIC) & (F.col("prev_plan") == PRO)
                & _starts_in(year))
    return d.agg(F.count_distinct("customer_id").cast("bigint").alias("customers"))


def subscriber_growth(subs: DataFrame) -> DataFrame:
    d = distinct_changes(subs)
    # The row in force on its start date: the highest plan id among same-day rows.
    eff = d.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
    eff = ordered_neighbours(eff, ["customer_id"], ["start_date"], ["start_date"], prev=False) \
        .withColumnRenamed("next_start_date", "next_start").drop("_rank")
    bounds = d.agg(F.trunc(F.min("start_date"), "month").alias("m0"),
                   F.trunc(F.max("start_date"), "month").alias("m1"))
    months = bounds.select(F.explode(F.sequence("m0", "m1", F.expr("interval 1 month")))
                           .alias("month_start"))
    last = F.last_day(F.col("m1"))
    spans = eff.crossJoin(F.broadcast(bounds)).select(
        "customer_id", "plan_id", "start_date",
        F.explode(F.coalesce(month_range(
            F.col("start_date"),
            F.least(F.coalesce(F.date_sub("next_start", 1), last), last)),
            F.array().cast("array<date>"))).alias("month_start"), "next_start")
    on_end = spans.where(F.col("plan_id").isin(BASIC, PRO, ANNUAL)).where(
        F.col("next_start").isNull() | (F.last_day("month_start") < F.col("next_start")))
    first_paid = eff.where(F.col("plan_id").isin(BASIC, PRO, ANNUAL)).groupBy("customer_id").agg(
        F.trunc(F.min("start_date"), "month").alias("first_paid_month"))
    twelve_mrr = (F.when(F.col("plan_id") == BASIC, F.lit(9.90 * 12))
                  .when(F.col("plan_id") == PRO, F.lit(19.90 * 12))
                  .otherwise(F.lit(199.0)))
    paying = on_end.join(first_paid, "customer_id").groupBy("month_start").agg(
        F.count(F.lit(1)).alias("paying"),
        F.sum(F.round(twelve_mrr, 2).cast("decimal(12,2)")).alias("mrr12"),
        F.count_if(F.col("first_paid_month") == F.col("month_start")).alias("new_paying"))
    churns = d.where(F.col("plan_id") == CHURN).groupBy(
        F.trunc("start_date", "month").alias("month_start")).agg(F.count(F.lit(1)).alias("churns"))
    out = months.join(paying, "month_start", "left").join(churns, "month_start", "left")
    z = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("paying", "new_paying", "churns")}
    prev = F.lag(z["paying"]).over(Window.orderBy("month_start"))
    res = out.select("month_start", z["paying"].cast("bigint").alias("paying"),
                     F.coalesce(round_ratio("mrr12", F.lit(12), 2, 1, 18),
                                F.lit(0).cast("decimal(18,2)")).alias("mrr"),
                     z["new_paying"].cast("bigint").alias("new_paying"),
                     z["churns"].cast("bigint").alias("churns"), prev.alias("_prev"))
    return res.select("month_start", "paying", "mrr", "new_paying", "churns",
                      round_ratio(F.col("paying") - F.col("_prev"), "_prev", 2, 100, 10)
                      .alias("growth_pct"))


def _first_billing_on_or_after(anchor: Column, day: Column) -> Column:
    """First date ``add_months(anchor, i)`` (i >= 0) on or after ``day``."""
    m = (F.year(day) - F.year(anchor)) * 12 + F.month(day) - F.month(anchor)
    cand = F.add_months(anchor, m)
    return F.when(cand >= day, cand).otherwise(F.add_months(anchor, m + 1))


def payment_schedule(subs: DataFrame, year: int = 2020) -> DataFrame:
    """One numbered row per payment dated in ``year``.

    Monthly plans pay on ``add_months(start, i)``, counted from the plan's own
    start so month-end clamping never drifts; the annual plan pays every 12
    months. Pro monthly to annual takes effect on the first pro-monthly billing
    date on or after the change, replacing that payment. Upgrades out of basic
    pay at once, less the basic price unless they fall on a basic billing date.

    A plan runs until the next row's effective start. (A delayed annual start
    is the next pro billing date, so no billing date of the pro plan can fall
    between a later row's start and it.) Previous and next rows come from
    rank-based neighbours, so a long customer history is not one task.
    """
    n = ordered_neighbours(distinct_changes(subs), ["customer_id"], ["start_date", "plan_id"],
                           ["plan_id", "start_date"])
    prev_plan, prev_start = F.col("prev_plan_id"), F.col("prev_start_date")
    next_plan, next_start = F.col("next_plan_id"), F.col("next_start_date")
    eff_start = F.when((F.col("plan_id") == ANNUAL) & (prev_plan == PRO),
                       _first_billing_on_or_after(prev_start, F.col("start_date"))
                       ).otherwise(F.col("start_date"))
    end = F.when((next_plan == ANNUAL) & (F.col("plan_id") == PRO),
                 _first_billing_on_or_after(F.col("start_date"), next_start)).otherwise(next_start)
    # Credit on an upgrade from basic, unless it lands on a basic billing date.
    on_bill = _first_billing_on_or_after(prev_start, F.col("start_date")) == F.col("start_date")
    credit = F.when((prev_plan == BASIC) & F.col("plan_id").isin(PRO, ANNUAL) & ~on_bill,
                    F.lit("9.90").cast("decimal(5,2)")).otherwise(F.lit(0).cast("decimal(5,2)"))
    n = n.select("customer_id", "plan_id", eff_start.alias("eff_start"), end.alias("end"),
                 credit.alias("credit"))
    year_end = F.make_date(F.lit(year), F.lit(12), F.lit(31))
    year_start = F.make_date(F.lit(year), F.lit(1), F.lit(1))
    paid = n.where(F.col("plan_id").isin(BASIC, PRO, ANNUAL))
    step = F.when(F.col("plan_id") == ANNUAL, 12).otherwise(1)
    horizon = F.least(F.coalesce(F.date_sub("end", 1), year_end), year_end)
    span = (F.year(horizon) - F.year("eff_start")) * 12 + F.month(horizon) - F.month("eff_start")
    k = F.when(span >= 0, F.sequence(F.lit(0), F.floor(span / step).cast("int")))
    pays = paid.select(
        "customer_id", "plan_id", "eff_start", "end", "credit", step.alias("step"),
        F.explode(F.coalesce(k, F.array().cast("array<int>"))).alias("i"))
    pays = pays.withColumn("payment_date", F.add_months("eff_start", F.col("i") * F.col("step")))
    pays = pays.where((F.col("end").isNull() | (F.col("payment_date") < F.col("end")))
                      & (F.col("payment_date") <= year_end) & (F.col("payment_date") >= year_start))
    amount = (plan_price(F.col("plan_id")) - F.when(F.col("i") == 0, F.col("credit"))
              .otherwise(F.lit(0))).cast("decimal(5,2)")
    pays = pays.select("customer_id", "plan_id", plan_name(F.col("plan_id")).alias("plan_name"),
                       "payment_date", amount.alias("amount"))
    numbered = rank_within_keys(pays, ["customer_id"], ["payment_date"])
    return numbered.select("customer_id", "plan_id", "plan_name", "payment_date", "amount",
                           (F.col("_rank") + 1).cast("int").alias("payment_order"))


# --- literal readings (published as ``<name>_as_written``) ---------------------

def monthly_plan_starts(subs: DataFrame) -> DataFrame:
    """All stored plan-start rows per calendar month, every plan."""
    return subs.groupBy(F.trunc("start_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("starts"))


def churn_rows_share(subs: DataFrame) -> DataFrame:
    """Churn rows and their percentage of all stored rows."""
    t = subs.agg(F.count_if(F.col("plan_id") == CHURN).alias("c"), F.count(F.lit(1)).alias("n"))
    return t.select(F.col("c").cast("bigint").alias("churn_rows"), F.col("n").cast("bigint").alias("rows"),
                    round_ratio("c", "n", 1, 100, 4).alias("churn_pct"))


def trial_customers_who_paid(subs: DataFrame) -> DataFrame:
    """Customers with any paid plan, as a percentage of customers with a trial."""
    per = subs.groupBy("customer_id").agg(
        F.max((F.col("plan_id") == TRIAL).cast("int")).alias("t"),
        F.max(F.col("plan_id").isin(BASIC, PRO, ANNUAL).cast("int")).alias("p"))
    t = per.agg(F.count_if(F.col("p") == 1).alias("paid"), F.count_if(F.col("t") == 1).alias("trial"))
    return t.select(F.col("paid").cast("bigint").alias("paying_customers"),
                    round_ratio("paid", "trial", 1, 100, 4).alias("paying_pct"))


def basic_after_pro(subs: DataFrame) -> DataFrame:
    """Customers whose basic start is on or after their pro-monthly start, any year.

    A customer's basic and pro rows are ordered by plan id and each start is
    compared with the next row's; repeated rows are kept.
    """
    rows = subs.where(F.col("plan_id").isin(BASIC, PRO))
    n = ordered_neighbours(rows, ["customer_id"], ["plan_id", "start_date"], ["start_date"],
                           prev=False)
    hit = n.where(F.col("next_start_date").isNotNull()
                  & (F.col("start_date") >= F.col("next_start_date")))
    return hit.agg(F.count_distinct("customer_id").cast("bigint").alias("customers"))


def cohort_retention(subs: DataFrame, horizons=(1, 3, 6)) -> DataFrame:
    """Share of each first-start month's customers on a paid plan N months later.

    A customer's plan on a day is the latest row on or before it (same date:
    highest plan id). A horizon counts only customers for whom first start + N
    months is on or before the last start date in the data, so recent cohorts
    are not shown as churned.
    """
    d = distinct_changes(subs)
    first = d.groupBy("customer_id").agg(F.min("start_date").alias("first_start"))
    end = d.agg(F.max("start_date").alias("data_end"))
    targets = first.crossJoin(F.broadcast(end)).select(
        "customer_id", "first_start", "data_end",
        F.explode(F.array(*[F.lit(n) for n in horizons])).alias("months_after"))
    targets = targets.withColumn("target", F.add_months("first_start", F.col("months_after"))) \
        .where(F.col("target") <= F.col("data_end"))
    at = targets.join(d, "customer_id").where(F.col("start_date") <= F.col("target")).groupBy(
        "customer_id", "first_start", "months_after").agg(
        F.max(F.struct("start_date", "plan_id")).getField("plan_id").alias("plan_id"))
    per = at.groupBy(F.trunc("first_start", "month").alias("cohort_month"), "months_after").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("plan_id").isin(BASIC, PRO, ANNUAL)).alias("paying"))
    return per.select("cohort_month", F.col("months_after").cast("int"),
                      F.col("customers").cast("bigint"), F.col("paying").cast("bigint"),
                      round_ratio("paying", "customers", 2, 100, 5).alias("pct"))


# --- plan history ----------------------------------------------------------------

def validate_changes(subs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good plan changes, quarantined rows with a reason)."""
    return split_quarantine(subs, [
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_plan_id", F.col("plan_id").isNull()),
        ("missing_start_date", F.col("start_date").isNull()),
        ("unknown_plan", ~F.col("plan_id").isin(*PLAN_NAMES)),
    ])


def plan_periods(changes: DataFrame) -> DataFrame:
    """One dated period per plan held, without overlaps or gaps.

    Of several plans that start on one day the highest plan_id counts. A period lasts until
    the day before the next one; the latest is open and marked as current.
    """
    starts = changes.groupBy("customer_id", "start_date").agg(F.max("plan_id").alias("plan_id"))
    n = ordered_neighbours(starts, ["customer_id"], ["start_date"], ["start_date"], prev=False)
    return n.select("customer_id", "plan_id", F.col("start_date").alias("valid_from"),
                    F.date_sub("next_start_date", 1).alias("valid_to"),
                    F.col("next_start_date").isNull().alias("is_current"))
