"""Bank ledger analyses over node stays and transactions.

Transactions carry an unsigned amount and a type: deposits add, purchases and
withdrawals subtract, any other type changes nothing. Rows have no id or time
of day, so every row counts and same-day rows share the day-end balance.

Balances are computed once per customer and transaction day (a partial
aggregation), then turned into balance *intervals*: the day-end balance of a
transaction day holds until the day before the next one, or until the end of
the ledger. Daily questions (30-day averages, month peaks, daily interest) are
answered from intervals with day-count arithmetic, so the work grows with the
number of transaction days, not with customers x calendar days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.numeric import round_ratio
from casework.operators.quantiles import exact_percentiles
from casework.operators.sequence import first_in_runs, with_neighbours
from casework.operators.spine import month_range
from casework.sources.sinks import split_quarantine

TYPES = ("deposit", "purchase", "withdrawal")
OPEN_END = "9999-12-31"


def signed_amount(type_col: Column, amount: Column) -> Column:
    return (F.when(type_col == "deposit", amount)
            .when(type_col.isin("purchase", "withdrawal"), -amount)
            .otherwise(F.lit(0))).cast("bigint")


# --- node stays ------------------------------------------------------------

def region_node_stats(stays: DataFrame) -> DataFrame:
    per = stays.groupBy("region_id").agg(F.count_distinct("node_id").alias("nodes"),
                                         F.count_distinct("customer_id").alias("customers"))
    total = stays.agg(F.count_distinct("node_id").alias("all_nodes"))
    return per.crossJoin(F.broadcast(total)).select(
        "region_id", F.col("nodes").cast("bigint"), F.col("customers").cast("bigint"),
        F.col("all_nodes").cast("bigint"))


def reallocation_moves(stays: DataFrame) -> DataFrame:
    """One row per move: customer, region of the stay left, and days on it.

    Consecutive stays on the same node merge into one stay starting at the
    first one's start; a merged stay followed by another is a move. Ordering
    uses ranks from a range-partitioned sort, so a customer with a very long
    history is spread over many tasks.
    """
    d = stays.dropDuplicates()
    order = ["start_date", "node_id", "end_date", "region_id"]
    starts = first_in_runs(d, ["customer_id"], order, "node_id")
    moves = with_neighbours(starts, ["customer_id"], order, ["start_date"], prev=False)
    return moves.where(F.col("next_start_date").isNotNull()).select(
        "customer_id", "region_id", F.datediff("next_start_date", "start_date").alias("days"))


def reallocation_days(stays: DataFrame) -> DataFrame:
    t = reallocation_moves(stays).agg(F.count(F.lit(1)).alias("moves"), F.sum("days").alias("s"))
    return t.select(F.col("moves").cast("bigint"),
                    round_ratio("s", "moves", 2, 1, 10).alias("avg_days"))


def reallocation_percentiles(stays: DataFrame) -> DataFrame:
    per = exact_percentiles(reallocation_moves(stays), "days", [0.5, 0.8, 0.95], ["region_id"])
    return per.select("region_id", F.col("n").alias("moves"), F.col("p")[0].alias("p50"),
                      F.col("p")[1].alias("p80"), F.col("p")[2].alias("p95"))


def approx_reallocation_percentiles(stays: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Greenwald-Khanna style estimates: bounded memory per region at any size."""
    per = reallocation_moves(stays).groupBy("region_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("moves"),
        F.percentile_approx("days", [0.5, 0.8, 0.95], accuracy).alias("p"))
    return per.select("region_id", "moves", F.col("p")[0].cast("int").alias("p50"),
                      F.col("p")[1].cast("int").alias("p80"), F.col("p")[2].cast("int").alias("p95"))


def validate_stays(stays: DataFrame):
    """Split raw stays into (clean distinct stays, quarantine with a reason)."""
    d = stays.dropDuplicates()
    is_open = F.col("end_date") == F.to_date(F.lit(OPEN_END))
    good, bad = split_quarantine(d, [
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_region_id", F.col("region_id").isNull()),
        ("missing_node_id", F.col("node_id").isNull()),
        ("missing_start_date", F.col("start_date").isNull()),
        ("missing_end_date", F.col("end_date").isNull()),
        ("end_before_start", ~F.coalesce(is_open, F.lit(False))
         & (F.col("end_date") < F.col("start_date"))),
    ])
    open_flag = F.coalesce(is_open, F.lit(False))
    end = F.when(~open_flag, F.col("end_date"))
    good = good.select("customer_id", "region_id", "node_id", "start_date", end.alias("end_date"),
                       open_flag.alias("is_open"),
                       (F.datediff(end, F.col("start_date")) + 1).cast("int").alias("stay_days"))
    return good, bad


# --- transactions ----------------------------------------------------------

def totals_by_txn_type(txns: DataFrame) -> DataFrame:
    return txns.groupBy("txn_type").agg(
        F.count_distinct("customer_id", "txn_date").cast("bigint").alias("customer_days"),
        F.count(F.lit(1)).cast("bigint").alias("txns"),
        F.sum("txn_amount").cast("bigint").alias("total_amount"))


def average_deposits(txns: DataFrame) -> DataFrame:
    per = txns.where(F.col("txn_type") == "deposit").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("txn_amount").alias("a"))
    t = per.agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("n"), F.sum("a").alias("a"))
    return t.select(F.col("customers").cast("bigint"),
                    round_ratio("n", "customers", 2, 1, 12).alias("avg_deposits"),
                    round_ratio("a", "customers", 2, 1, 14).alias("avg_amount"))


def monthly_active_customers(txns: DataFrame) -> DataFrame:
    per = txns.groupBy("customer_id", F.trunc("txn_date", "month").alias("month_start")).agg(
        F.count_if(F.col("txn_type") == "deposit").alias("dep"),
        F.count_if(F.col("txn_type") == "purchase").alias("pur"),
        F.count_if(F.col("txn_type") == "withdrawal").alias("wd"))
    ok = (F.col("dep") > 1) & ((F.col("pur") == 1) | (F.col("wd") == 1))
    return per.groupBy("month_start").agg(F.count_if(ok).cast("bigint").alias("customers"))


def daily_net(txns: DataFrame) -> DataFrame:
    """Signed net amount and number of transactions per customer and day."""
    return txns.groupBy("customer_id", "txn_date").agg(
        F.sum(signed_amount(F.col("txn_type"), F.col("txn_amount"))).alias("net"),
        F.count(F.lit(1)).alias("txns"))


def ledger_end(txns: DataFrame) -> DataFrame:
    """One-row frame: the last day of the table's last month, and its first month."""
    return txns.agg(F.last_day(F.max("txn_date")).alias("ledger_end"),
                    F.trunc(F.min("txn_date"), "month").alias("ledger_first_month"))


def monthly_closing_balances(txns: DataFrame) -> DataFrame:
    per_month = txns.groupBy("customer_id", F.trunc("txn_date", "month").alias("m")).agg(
        F.sum(signed_amount(F.col("txn_type"), F.col("txn_amount"))).alias("net"))
    first = per_month.groupBy("customer_id").agg(F.min("m").alias("m0"))
    spine = first.crossJoin(F.broadcast(ledger_end(txns))).select(
        "customer_id", F.explode(F.coalesce(month_range(F.col("m0"), F.col("ledger_end")),
                                            F.array().cast("array<date>"))).alias("m"))
    joined = spine.join(per_month, ["customer_id", "m"], "left")
    w = Window.partitionBy("customer_id").orderBy("m").rowsBetween(Window.unboundedPreceding, 0)
    net = F.coalesce(F.col("net"), F.lit(0)).cast("bigint")
    return joined.select("customer_id", F.last_day("m").alias("month_end"),
                         net.alias("net_change"),
                         F.sum(net).over(w).cast("bigint").alias("closing_balance"))


def balance_growth_share(txns: DataFrame, threshold_pct: int = 5) -> DataFrame:
    c = monthly_closing_balances(txns)
    w = Window.partitionBy("customer_id").orderBy("month_end")
    c = c.withColumn("prev", F.lag("closing_balance").over(w)).where(
        F.col("prev").isNotNull() & (F.col("prev") != 0))
    grew = (F.col("closing_balance") - F.col("prev")) * 100 > F.abs(F.col("prev")) * threshold_pct
    per = c.groupBy("month_end").agg(F.count(F.lit(1)).alias("base"), F.count_if(grew).alias("grew"))
    return per.select("month_end", F.col("base").cast("bigint"), F.col("grew").cast("bigint"),
                      round_ratio("grew", "base", 2, 100, 5).alias("pct"))


def day_balances(txns: DataFrame) -> DataFrame:
    """Day-end balance on each customer's transaction days."""
    w = Window.partitionBy("customer_id").orderBy("txn_date").rowsBetween(
        Window.unboundedPreceding, 0)
    return daily_net(txns).withColumn("balance", F.sum("net").over(w).cast("bigint"))


def running_balance(txns: DataFrame) -> DataFrame:
    bal = day_balances(txns).select("customer_id", "txn_date", "balance")
    return txns.join(bal, ["customer_id", "txn_date"], "left").select(
        "customer_id", "txn_date", "txn_type", "txn_amount",
        F.col("balance").alias("running_balance"))


def balance_stats(txns: DataFrame) -> DataFrame:
    """Lowest, mean and highest balance after a transaction.

    All transactions of a day share the day's balance, so it counts once for each.
    """
    per = day_balances(txns).groupBy("customer_id").agg(
        F.min("balance").alias("min_balance"), F.sum(F.col("balance") * F.col("txns")).alias("s"),
        F.sum("txns").alias("n"), F.max("balance").alias("max_balance"))
    return per.select("customer_id", F.col("min_balance").cast("bigint"),
                      round_ratio("s", "n", 2, 1, 18).alias("avg_balance"),
                      F.col("max_balance").cast("bigint"))


def balance_intervals(txns: DataFrame) -> DataFrame:
    """Day-end balances as intervals [start, end] that run to the ledger end.

    Columns: customer_id, start, end, balance, first_day (the customer's first
    transaction day).
    """
    bal = day_balances(txns)
    w = Window.partitionBy("customer_id").orderBy("txn_date")
    bal = bal.withColumn("_next", F.lead("txn_date").over(w)).withColumn(
        "first_day", F.min("txn_date").over(Window.partitionBy("customer_id")))
    out = bal.crossJoin(F.broadcast(ledger_end(txns)))
    return out.select("customer_id", F.col("txn_date").alias("start"),
                      F.coalesce(F.date_sub("_next", 1), F.col("ledger_end")).alias("end"),
                      "balance", "first_day", "ledger_end", "ledger_first_month")


def _interval_months(iv: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Pair each interval with every month whose [month_start - lookback, month_end] it touches."""
    months = month_range(F.col("start"), F.least(F.date_add("end", lookback_days), F.col("ledger_end")))
    return iv.select("*", F.explode(F.coalesce(months, F.array().cast("array<date>"))).alias("m"))


def _overlap(a: Column, b: Column, lo: Column, hi: Column) -> Column:
    """Number of days in [a, b] ∩ [lo, hi] (0 when disjoint)."""
    return F.greatest(F.lit(0), F.datediff(F.least(b, hi), F.greatest(a, lo)) + 1)


def data_allocation_by_month(txns: DataFrame, window_days: int = 30) -> DataFrame:
    iv = balance_intervals(txns)
    pairs = _interval_months(iv, window_days - 1)
    me = F.last_day("m")
    w_lo = F.date_sub(me, window_days - 1)
    in_window = _overlap(F.col("start"), F.col("end"), w_lo, me)
    in_month = _overlap(F.col("start"), F.col("end"), F.col("m"), me)
    per = pairs.groupBy("customer_id", "m").agg(
        F.sum(F.col("balance") * in_window).alias("bal_days"),
        F.first("first_day").alias("first_day"),
        F.max(F.when(in_month > 0, F.col("balance"))).alias("peak"),
        F.max(F.when(me.between(F.col("start"), F.col("end")), F.col("balance"))).alias("close"))
    days_in_window = F.datediff(me, F.greatest(w_lo, F.col("first_day"))) + 1
    per = per.select(
        "customer_id", "m",
        F.greatest(round_ratio("bal_days", days_in_window, 2, 1, 20),
                   F.lit(0).cast("decimal(20,2)")).alias("avg30"),
        F.greatest(F.col("peak"), F.lit(0)).alias("peak"),
        F.greatest(F.col("close"), F.lit(0)).alias("close"))
    # From the first transaction to the ledger's end, every month has a balance.
    months = per.groupBy("m").agg(F.sum("avg30").alias("avg30"), F.sum("peak").alias("peak"),
                                  F.sum("close").alias("close"))
    out = months.withColumn("prev", F.lag("close").over(Window.orderBy("m")))
    return out.select(F.col("m").alias("month_start"),
                      F.coalesce(F.col("prev"), F.lit(0)).cast("bigint").alias("option_prev_month"),
                      F.coalesce(F.col("avg30"), F.lit(0)).cast("decimal(20,2)").alias("option_avg_30"),
                      F.coalesce(F.col("peak"), F.lit(0)).cast("bigint").alias("option_peak"))


def monthly_interest(txns: DataFrame, annual_rate: float = 0.06, days_per_year: int = 365
                     ) -> DataFrame:
    """Simple and daily-compounded interest on positive day-end balances, per month.

    Compounding: I(t) = (1+r) I(t-1) + r b(t) = (1+r)^t * sum_{s<=t} r b(s) (1+r)^-s,
    with t counted in days from the customer's first day. Each interval adds a
    geometric series to the inner sum, so a running sum over months replaces
    the day-by-day recursion.
    """
    r = annual_rate / days_per_year
    q = 1.0 / (1.0 + r)
    iv = balance_intervals(txns).withColumn("pos", F.greatest(F.col("balance"), F.lit(0)))
    pairs = _interval_months(iv)
    me = F.last_day("m")
    lo = F.greatest(F.col("start"), F.col("m"))
    hi = F.least(F.col("end"), me)
    days = _overlap(F.col("start"), F.col("end"), F.col("m"), me)
    s0 = F.datediff(lo, F.col("first_day")).cast("double")
    s1 = F.datediff(hi, F.col("first_day")).cast("double")
    # sum_{s=s0}^{s1} q^s = (q^s0 - q^(s1+1)) / (1 - q)
    geo = F.when(days > 0, (F.pow(F.lit(q), s0) - F.pow(F.lit(q), s1 + 1)) / F.lit(1 - q)) \
        .otherwise(F.lit(0.0))
    per = pairs.groupBy("customer_id", "m").agg(
        F.sum(F.col("pos") * days).alias("bal_days"),
        F.sum(F.col("pos") * geo).alias("disc"),
        F.first("first_day").alias("first_day"))
    w = Window.partitionBy("customer_id").orderBy("m")
    acc = per.withColumn("cum", F.sum("disc").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    t_end = F.datediff(me, F.col("first_day")).cast("double")
    acc = acc.withColumn("I", F.lit(r) * F.pow(F.lit(1 + r), t_end) * F.col("cum"))
    acc = acc.withColumn("prev_I", F.coalesce(F.lag("I").over(w), F.lit(0.0)))
    per_cm = acc.select("m", F.round(F.col("bal_days") * F.lit(r), 2).alias("simple"),
                        F.round(F.col("I") - F.col("prev_I"), 2).alias("compound"))
    months = ledger_end(txns).select(F.explode(F.sequence(
        "ledger_first_month", F.trunc("ledger_end", "month"), F.expr("interval 1 month"))).alias("m"))
    tot = per_cm.groupBy("m").agg(F.sum("simple").alias("s"), F.sum("compound").alias("c"))
    out = months.join(tot, "m", "left")
    return out.select(F.col("m").alias("month_start"),
                      F.round(F.coalesce(F.col("s"), F.lit(0.0)), 2).alias("simple_interest"),
                      F.round(F.coalesce(F.col("c"), F.lit(0.0)), 2).alias("compound_interest"))


def validate_txns(txns: DataFrame):
    """Split raw transactions into (signed ledger rows, quarantine with a reason)."""
    t = F.lower(F.trim(F.col("txn_type")))
    good, bad = split_quarantine(txns, [
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_txn_date", F.col("txn_date").isNull()),
        ("missing_amount", F.col("txn_amount").isNull()),
        ("negative_amount", F.col("txn_amount") < 0),
        ("unknown_txn_type", t.isNull() | ~t.isin(*TYPES)),
    ])
    good = good.withColumn("txn_type", F.lower(F.trim("txn_type")))
    good = good.select("customer_id", "txn_date", "txn_type", "txn_amount",
                       F.when(F.col("txn_type") == "deposit", F.col("txn_amount"))
                       .otherwise(-F.col("txn_amount")).cast("bigint").alias("signed_amount"),
                       F.trunc("txn_date", "month").alias("txn_month"))
    return good, bad


# --- literal readings (published as ``<name>_as_written``) ---------------------

def allocation_rows_per_region(stays: DataFrame) -> DataFrame:
    """Stored allocation rows divided by the number of regions, whole number."""
    t = stays.agg(F.count("node_id").alias("rows"), F.count_distinct("region_id").alias("regions"))
    return t.select(F.col("rows").cast("bigint"), F.col("regions").cast("bigint"),
                    round_ratio("rows", "regions", 0, 1).cast("bigint").alias("avg_nodes"))


def average_activity(txns: DataFrame) -> DataFrame:
    """Customer-days and amount of all transaction types per customer, whole numbers."""
    t = txns.agg(F.count_distinct("customer_id", "txn_date").alias("days"),
                 F.sum("txn_amount").alias("amount"), F.count_distinct("customer_id").alias("c"))
    return t.select(round_ratio("days", "c", 0, 1).cast("bigint").alias("avg_txn_count"),
                    round_ratio("amount", "c", 0, 1).cast("bigint").alias("avg_txn_sum"))


def monthly_net_flow(txns: DataFrame) -> DataFrame:
    """Net flow of each active month, equal same-day amounts of a customer counted once."""
    signed = (F.when(F.col("txn_type") == "deposit", F.col("txn_amount"))
              .when(F.col("txn_type").isin("purchase", "withdrawal"), -F.col("txn_amount")))
    d = txns.select("customer_id", "txn_date", signed.alias("amt")).distinct()
    return d.groupBy("customer_id", F.date_format("txn_date", "yyyy-MM").alias("txn_month")).agg(
        F.sum("amt").cast("bigint").alias("closing_balance"))


def negative_balance_days(txns: DataFrame) -> DataFrame:
    """Per customer and month: days with a balance, and days whose day-end balance is negative.

    Days run from the customer's first transaction to the end of the ledger's
    last month; computed from balance intervals, not a day-by-day series.
    """
    pairs = _interval_months(balance_intervals(txns))
    days = _overlap(F.col("start"), F.col("end"), F.col("m"), F.last_day("m"))
    per = pairs.groupBy("customer_id", "m").agg(
        F.sum(days).alias("days"),
        F.sum(F.when(F.col("balance") < 0, days).otherwise(0)).alias("negative_days"))
    return per.where(F.col("days") > 0).select(
        "customer_id", F.col("m").alias("month_start"), F.col("days").cast("int"),
        F.col("negative_days").cast("int"))


def node_load_by_month(stays: DataFrame) -> DataFrame:
    """Customers on each region's nodes at every month end.

    A stay covers a month end when start_date <= month end <= end_date; open
    stays (the sentinel end) run to the last month in which any stay starts or
    closes. Each stay expands only into the month ends it covers.
    """
    d = stays.dropDuplicates()
    sentinel = F.to_date(F.lit(OPEN_END))
    end = F.when(F.col("end_date") != sentinel, F.col("end_date"))
    horizon = d.agg(F.last_day(F.greatest(F.max("start_date"), F.max(end))).alias("_h"))
    spans = d.crossJoin(F.broadcast(horizon)).select(
        "region_id", "node_id", "customer_id", "start_date",
        F.least(F.coalesce(end, F.col("_h")), F.col("_h")).alias("_until"))
    months = F.explode(F.coalesce(month_range(F.col("start_date"), F.col("_until")),
                                  F.array().cast("array<date>")))
    covered = spans.select("region_id", "node_id", "customer_id", "start_date", "_until",
                           months.alias("_m")).withColumn("month_end", F.last_day("_m")).where(
        (F.col("month_end") >= F.col("start_date")) & (F.col("month_end") <= F.col("_until")))
    return covered.groupBy("region_id", "node_id", "month_end").agg(
        F.count_distinct("customer_id").cast("bigint").alias("customers"))


def node_exposure(txns: DataFrame, stays: DataFrame) -> DataFrame:
    """Money on each node at every month end: customers, their balances, and the positive ones.

    A customer is on the node of the latest stay that covers the month end, then the
    smallest region and node. Stays are written out as the month ends they cover, up to the
    ledger's last, so they meet the balances by an equal customer and month end. Customers
    without a stay are in a group whose region and node are NULL.
    """
    balances = monthly_closing_balances(txns)
    last = F.least(F.trunc("end_date", "month"), F.trunc("ledger_end", "month"))
    months = month_range(F.greatest(F.trunc("start_date", "month"), F.col("ledger_first_month")), last)
    covered = stays.crossJoin(F.broadcast(ledger_end(txns))).select(
        "customer_id", "region_id", "node_id", "start_date", "end_date",
        F.explode(F.coalesce(months, F.array().cast("array<date>"))).alias("m")) \
        .withColumn("month_end", F.last_day("m")) \
        .where(F.col("month_end").between(F.col("start_date"), F.col("end_date")))
    age = F.datediff(F.lit(OPEN_END).cast("date"), "start_date")
    node = covered.groupBy("customer_id", "month_end").agg(
        F.min(F.struct(age.alias("age"), "region_id", "node_id")).alias("stay"))
    balance = F.col("closing_balance")
    return balances.join(node, ["customer_id", "month_end"], "left").groupBy(
        "month_end", F.col("stay.region_id").alias("region_id"),
        F.col("stay.node_id").alias("node_id")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum(balance).alias("balance"),
        F.sum(F.greatest(balance, F.lit(0))).alias("held"))
