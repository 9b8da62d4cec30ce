"""Weekly sales analyses over a pre-aggregated mart (one row per week and slice).

``clean_weekly_sales`` types the feed once: the ``d/m/yy`` week date becomes a
date (two-digit years mean 20yy), week numbers count 7-day blocks from
1 January, and the segment code is decoded into an age band and a demographic
with constant expressions. Every other analysis starts from the clean rows;
rows whose date does not parse are quarantined there and skipped here.

Before/after comparisons filter on plain date ranges, which Spark can push to
the scan when the clean table is stored partitioned or sorted by week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.dates import parse_short_dmy, week_block
from casework.functions.numeric import round_ratio
from casework.operators.runs import consecutive_runs
from casework.operators.shares import share_of_group

# Age band by the segment's last character.
AGE_BANDS = {"1": "Young Adults", "2": "Middle Aged", "3": "Retirees", "4": "Retirees"}
# Demographic by the segment's first character.
DEMOGRAPHICS = {"C": "Couples", "F": "Families"}
DIMENSIONS = ["region", "platform", "age_band", "demographic", "customer_type"]


def _lookup(d: dict, key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for kv in sorted(d.items()) for x in kv])
    return F.coalesce(m[key], F.lit("unknown"))


def _with_calendar(raw: DataFrame) -> DataFrame:
    seg_raw = F.trim(F.col("segment"))
    segment = F.when(F.col("segment").isNull() | (F.lower(seg_raw) == "null"),
                     F.lit("unknown")).otherwise(seg_raw)
    return raw.withColumn("_wd", parse_short_dmy("week_date")).withColumn("_seg", segment)


def clean_weekly_sales(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows whose week_date does not parse)."""
    t = _with_calendar(raw)
    bad = t.where(F.col("_wd").isNull()).drop("_wd", "_seg").withColumn(
        "quarantine_reason", F.lit("unparseable_week_date"))
    good = t.where(F.col("_wd").isNotNull())
    seg = F.col("_seg")
    clean = good.select(
        F.col("_wd").alias("week_date"),
        week_block("_wd").alias("week_number"),
        F.month("_wd").cast("int").alias("month_number"),
        F.year("_wd").cast("int").alias("calendar_year"),
        "region", "platform", seg.alias("segment"),
        _lookup(AGE_BANDS, F.substring(seg, -1, 1)).alias("age_band"),
        _lookup(DEMOGRAPHICS, F.substring(seg, 1, 1)).alias("demographic"),
        "customer_type", "transactions", "sales",
        round_ratio("sales", "transactions", 2, 1, 18).alias("avg_transaction"))
    return clean, bad


def clean_weekly_sales_as_written(raw: DataFrame) -> DataFrame:
    """The feed with ISO weeks, no age band for segment 4 and whole-number averages.

    Segment text counts as it stands: only the exact text ``null`` becomes ``unknown``.
    """
    day = parse_short_dmy("week_date")
    bands = {digit: band for digit, band in AGE_BANDS.items() if digit != "4"}
    return raw.withColumn("_wd", day).where(F.col("_wd").isNotNull()).select(
        F.col("_wd").alias("week_date"), F.weekofyear("_wd").alias("week_number"),
        F.month("_wd").alias("month_number"), F.year("_wd").alias("calendar_year"),
        "region", "platform",
        F.when(F.col("segment") == "null", "unknown").otherwise(F.col("segment")).alias("segment"),
        "customer_type", "transactions", "sales",
        _lookup(bands, F.substring("segment", -1, 1)).alias("age_band"),
        _lookup(DEMOGRAPHICS, F.substring("segment", 1, 1)).alias("demographic"),
        F.when(F.col("transactions") != 0, F.expr("sales div transactions"))
        .cast("decimal(18,2)").alias("avg_transaction"))


def clean_rows(raw: DataFrame) -> DataFrame:
    return clean_weekly_sales(raw)[0]


def reporting_weekday(clean: DataFrame) -> DataFrame:
    return clean.select(F.date_format("week_date", "EEEE").alias("weekday")).distinct()


def missing_weeks(clean: DataFrame, last_week: int = 52) -> DataFrame:
    years = clean.select("calendar_year").distinct()
    spine = years.select("calendar_year",
                         F.explode(F.sequence(F.lit(1), F.lit(last_week))).alias("week_number"))
    present = clean.select("calendar_year", "week_number").distinct()
    absent = spine.join(present, ["calendar_year", "week_number"], "left_anti")
    runs = consecutive_runs(absent, ["calendar_year"], "week_number")
    return runs.select("calendar_year", F.col("first").cast("int").alias("first_week"),
                       F.col("last").cast("int").alias("last_week"),
                       F.col("length").cast("int").alias("weeks"))


def transactions_by_year(clean: DataFrame) -> DataFrame:
    return clean.groupBy("calendar_year").agg(F.sum("transactions").cast("bigint").alias("transactions"))


def sales_by_region_month(clean: DataFrame) -> DataFrame:
    return clean.groupBy("region", "month_number").agg(F.sum("sales").cast("bigint").alias("sales"))


def transactions_by_platform(clean: DataFrame) -> DataFrame:
    return clean.groupBy("platform").agg(F.sum("transactions").cast("bigint").alias("transactions"))


def platform_share(clean: DataFrame) -> DataFrame:
    per = clean.groupBy("month_number", "platform").agg(F.sum("sales").cast("bigint").alias("sales"))
    return share_of_group(per, "sales", ["month_number"], "pct", 2, 5)


def demographic_share(clean: DataFrame) -> DataFrame:
    per = clean.groupBy("calendar_year", "demographic").agg(
        F.sum("sales").cast("bigint").alias("sales"))
    return share_of_group(per, "sales", ["calendar_year"], "pct", 2, 5)


def top_retail_segment(clean: DataFrame, platform: str = "Store") -> DataFrame:
    d = clean.where((F.col("platform") == platform) & (F.col("age_band") != "unknown")
                    & (F.col("demographic") != "unknown"))
    per = d.groupBy("age_band", "demographic").agg(F.sum("sales").cast("bigint").alias("sales"))
    return per.orderBy(F.col("sales").desc(), "age_band", "demographic").limit(1)


def average_transaction_size(clean: DataFrame) -> DataFrame:
    per = clean.groupBy("calendar_year", "platform").agg(F.sum("sales").alias("s"),
                                                         F.sum("transactions").alias("t"))
    return per.select("calendar_year", "platform",
                      round_ratio("s", "t", 2, 1, 18).alias("avg_transaction"))


def _change_cols(before: Column, after: Column) -> list[Column]:
    return [before.cast("bigint").alias("before_sales"), after.cast("bigint").alias("after_sales"),
            (after - before).cast("bigint").alias("change"),
            round_ratio(after - before, before, 2, 100, 10).alias("pct")]


def before_after(clean: DataFrame, baseline: str = "2020-06-15", weeks=(4, 12)) -> DataFrame:
    b = F.to_date(F.lit(baseline))
    widest = max(weeks)
    d = clean.where((F.col("week_date") >= F.date_sub(b, 7 * widest))
                    & (F.col("week_date") < F.date_add(b, 7 * widest)))
    aggs = []
    for n in weeks:
        lo, hi = F.date_sub(b, 7 * n), F.date_add(b, 7 * n)
        wd = F.col("week_date")
        aggs += [F.coalesce(F.sum(F.when((wd >= lo) & (wd < b), F.col("sales"))), F.lit(0)).alias(f"b{n}"),
                 F.coalesce(F.sum(F.when((wd >= b) & (wd < hi), F.col("sales"))), F.lit(0)).alias(f"a{n}")]
    t = d.agg(*aggs)
    rows = [t.select(F.lit(n).cast("int").alias("weeks"), *_change_cols(F.col(f"b{n}"), F.col(f"a{n}")))
            for n in weeks]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def before_after_by_year(clean: DataFrame, baseline: str = "2020-06-15", weeks=(4, 12)) -> DataFrame:
    k = week_block(F.to_date(F.lit(baseline)))
    wn = F.col("week_number")
    aggs = []
    for n in weeks:
        aggs += [F.sum(F.when((wn >= k - n) & (wn <= k - 1), F.col("sales"))).alias(f"b{n}"),
                 F.sum(F.when((wn >= k) & (wn <= k + n - 1), F.col("sales"))).alias(f"a{n}")]
    per = clean.groupBy("calendar_year").agg(*aggs)
    parts = [per.select("calendar_year", F.lit(n).cast("int").alias("weeks"),
                        *_change_cols(F.coalesce(F.col(f"b{n}"), F.lit(0)),
                                      F.coalesce(F.col(f"a{n}"), F.lit(0))))
             for n in weeks]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def impact_by_dimension(clean: DataFrame, baseline: str = "2020-06-15", weeks: int = 12) -> DataFrame:
    b = F.to_date(F.lit(baseline))
    lo, hi = F.date_sub(b, 7 * weeks), F.date_add(b, 7 * weeks)
    d = clean.where((F.col("week_date") >= lo) & (F.col("week_date") < hi))
    long = d.select("week_date", "sales", F.explode(F.array(*[
        F.struct(F.lit(dim).alias("dimension"), F.col(dim).cast("string").alias("dim_value"))
        for dim in DIMENSIONS])).alias("x")).select("x.dimension", "x.dim_value", "week_date", "sales")
    per = long.groupBy("dimension", "dim_value").agg(
        F.coalesce(F.sum(F.when(F.col("week_date") < b, F.col("sales"))), F.lit(0)).alias("bs"),
        F.coalesce(F.sum(F.when(F.col("week_date") >= b, F.col("sales"))), F.lit(0)).alias("as_"))
    per = per.where(F.col("bs") > 0).select("dimension", "dim_value", *[
        c for c in _change_cols(F.col("bs"), F.col("as_"))])
    w = Window.partitionBy("dimension").orderBy(F.col("pct").asc())
    return per.select("dimension", "dim_value", "before_sales", "after_sales", "pct",
                      F.rank().over(w).cast("int").alias("fall_rank"))


def average_yearly_sales_by_platform(clean: DataFrame) -> DataFrame:
    """A literal reading of transaction size: mean yearly sales per platform, whole number."""
    per = clean.groupBy("calendar_year", "platform").agg(F.sum("sales").alias("s"))
    t = per.groupBy("platform").agg(F.sum("s").alias("s"), F.count(F.lit(1)).alias("n"))
    return t.select("platform", round_ratio("s", "n", 0, 1).cast("bigint").alias("avg_sales"))


def sales_outliers(clean: DataFrame, days: int = 56, deviations: int = 2) -> DataFrame:
    """Weeks whose sales lie more than ``deviations`` standard deviations from the mean before.

    The baseline of a region and platform's week is its weeks of the ``days`` days before;
    absent weeks are no part of it, and with fewer than two a week is not judged. Means and
    deviations are compared through whole-number sums, so a week exactly on the limit is
    never reported by a rounding error.
    """
    weeks = clean.groupBy("region", "platform", "week_date").agg(F.sum("sales").alias("sales"))
    before = Window.partitionBy("region", "platform").orderBy(
        F.datediff("week_date", F.lit("1970-01-01").cast("date"))).rangeBetween(-days, -1)
    s = F.col("sales").cast("decimal(18,0)")
    judged = weeks.select("*", F.count(F.lit(1)).over(before).cast("int").alias("baseline_weeks"),
                          F.sum(s).over(before).cast("decimal(18,0)").alias("_sum"),
                          F.sum(s * s).over(before).cast("decimal(36,0)").alias("_squares")) \
        .where(F.col("baseline_weeks") > 1)
    n = F.col("baseline_weeks").cast("decimal(5,0)")
    # n times the distance from the mean, and n squared times the summed squares around it.
    distance = (n * s - F.col("_sum")).cast("decimal(18,0)")
    spread = (n * F.col("_squares") - F.col("_sum") * F.col("_sum")).cast("decimal(38,0)")
    far = distance * distance * (n - 1) > F.lit(deviations ** 2).cast("decimal(5,0)") * n * spread
    return judged.where(far).select(
        "region", "platform", "week_date", "sales", "baseline_weeks",
        (F.col("_sum").cast("double") / F.col("baseline_weeks")).alias("baseline_mean"),
        F.sqrt(spread.cast("double") / (F.col("baseline_weeks") * (F.col("baseline_weeks") - 1)))
        .alias("baseline_stddev"))
