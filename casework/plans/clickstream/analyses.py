"""Clickstream analyses over site events.

Event types: 1 page view, 2 add to cart, 3 purchase, 4 ad impression,
5 ad click. A visit "purchases" when it holds a type 3 event; a cart add
counts as purchased when its visit purchases.

Scale notes. Events are the largest table and are skewed: one crawler cookie
holds about a tenth of all rows in long, view-only visits. Hence:

* exact replays are removed after filtering to the event types a query needs, so
  the dedup shuffle carries only those rows, and in shuffled partitions, so that no
  task remembers all the events of a large, well compressed piece of a file;
* per-visit facts (purchase flag, first cookie, counts) are aggregations with
  map-side partial aggregation, never windows over a whole visit;
* joins against the visit-level purchase flag use only cart-add events, which
  the crawler does not produce;
* pages and campaigns are small fixed dimensions; joins to them are left to the planner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.dates import monday_of
from casework.functions.numeric import round_ratio
from casework.operators.intervals import expand_days, expand_int_range, resolve_calendar
from casework.operators.ranking import best_per_group, top_n
from casework.operators.strings import ordered_join
from casework.sources.sinks import split_quarantine

VIEW, CART_ADD, PURCHASE, IMPRESSION, CLICK = 1, 2, 3, 4, 5

# Event type names, by code.
EVENT_NAMES = {1: "Page View", 2: "Add to Cart", 3: "Purchase", 4: "Ad Impression",
               5: "Ad Click"}


def distinct_events(events: DataFrame, types: list[int] | None = None) -> DataFrame:
    """Events with exact replays removed, optionally restricted to some types."""
    if types is not None:
        events = events.where(F.col("event_type").isin(types))
    return drop_replays(events)


def drop_replays(events: DataFrame) -> DataFrame:
    """Each distinct row once.

    Replays are rare, so combining rows before the shuffle would save little and hold
    nearly every row of a task's input in memory.
    """
    return events.repartition(*events.columns).dropDuplicates()


def product_pages(pages: DataFrame) -> DataFrame:
    """Pages showing a product."""
    return (pages.where(F.col("product_id").isNotNull()).select(
            "page_id", "product_id", F.col("page_name").alias("product_name"),
            "product_category"))


def purchase_visits(events: DataFrame) -> DataFrame:
    """Distinct visit ids that contain a purchase event."""
    return events.where(F.col("event_type") == PURCHASE).select("visit_id").distinct()


def user_cookie_stats(visitors: DataFrame) -> DataFrame:
    pairs = visitors.select("user_id", "cookie_id").distinct()
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    t = per_user.agg(F.count(F.lit(1)).alias("users"), F.sum("n").alias("pairs"))
    return t.select(F.col("users").cast("bigint"),
                    round_ratio("pairs", "users", 0, 1).cast("bigint").alias("avg_cookies"))


def monthly_visits(events: DataFrame) -> DataFrame:
    first = events.groupBy("visit_id").agg(F.min("event_time").alias("t0"))
    return first.groupBy(F.trunc(F.to_date("t0"), "month").alias("month_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("visits"))


def events_by_type(events: DataFrame) -> DataFrame:
    counts = distinct_events(events).groupBy("event_type").agg(
        F.count(F.lit(1)).cast("bigint").alias("events"))
    name = F.lit(None).cast("string")
    for code, label in sorted(EVENT_NAMES.items(), reverse=True):
        name = F.when(F.col("event_type") == code, F.lit(label)).otherwise(name)
    return counts.select("event_type", name.alias("event_name"), "events")


def purchase_visit_rate(events: DataFrame) -> DataFrame:
    per_visit = events.groupBy("visit_id").agg(
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("p"))
    t = per_visit.agg(F.count(F.lit(1)).alias("visits"), F.sum("p").alias("pv"))
    return t.select(F.col("visits").cast("bigint"),
                    F.coalesce(F.col("pv"), F.lit(0)).cast("bigint").alias("purchase_visits"),
                    round_ratio(F.coalesce(F.col("pv"), F.lit(0)), "visits", 2, 100, 5)
                    .alias("pct"))


def checkout_dropoff(events: DataFrame, pages: DataFrame, page_name: str = "Checkout") -> DataFrame:
    checkout = (pages.where(F.col("page_name") == page_name)
                                  .select(F.col("page_id").alias("_checkout")))
    flagged = events.join(checkout, F.col("page_id") == F.col("_checkout"), "left")
    per_visit = flagged.groupBy("visit_id").agg(
        F.max(((F.col("event_type") == VIEW) & F.col("_checkout").isNotNull()).cast("int"))
        .alias("saw"),
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("bought"))
    t = per_visit.agg(F.count(F.lit(1)).alias("visits"),
                      F.sum(((F.col("saw") == 1) & (F.col("bought") == 0)).cast("int"))
                      .alias("dropped"))
    dropped = F.coalesce(F.col("dropped"), F.lit(0))
    return t.select(F.col("visits").cast("bigint"), dropped.cast("bigint").alias("dropped"),
                    round_ratio(dropped, "visits", 2, 100, 5).alias("pct"))


def top_pages(events: DataFrame, pages: DataFrame, k: int = 3) -> DataFrame:
    views = (distinct_events(events.where(F.col("page_id").isNotNull()), [VIEW])
             .groupBy("page_id").agg(F.count(F.lit(1)).cast("bigint").alias("views")))
    best = top_n(views, [F.col("views").desc(), F.col("page_id").asc()], k, "page_rank")
    names = (pages.select("page_id", "page_name"))
    return best.join(names, "page_id", "left").select("page_rank", "page_id", "page_name", "views")


def category_engagement(events: DataFrame, pages: DataFrame) -> DataFrame:
    cats = (pages.where(F.col("product_category").isNotNull())
                              .select("page_id", "product_category"))
    per_page = distinct_events(events).groupBy("page_id").agg(
        F.count_if(F.col("event_type") == VIEW).alias("v"),
        F.count_if(F.col("event_type") == CART_ADD).alias("c"))
    return per_page.join(cats, "page_id").groupBy("product_category").agg(
        F.sum("v").cast("bigint").alias("views"), F.sum("c").cast("bigint").alias("cart_adds"))


def _cart_adds_with_purchase(events: DataFrame) -> DataFrame:
    """Distinct cart-add events with a flag telling whether their visit purchased."""
    adds = distinct_events(events, [CART_ADD])
    bought = purchase_visits(events).withColumn("_bought", F.lit(True))
    return adds.join(bought, "visit_id", "left").withColumn(
        "purchased", F.coalesce(F.col("_bought"), F.lit(False))).drop("_bought")


def product_funnel(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Views, cart adds, abandoned and purchased cart adds per product page."""
    prods = product_pages(pages)
    views = (distinct_events(events, [VIEW]).groupBy("page_id")
             .agg(F.count(F.lit(1)).alias("views")))
    adds = _cart_adds_with_purchase(events).groupBy("page_id").agg(
        F.count(F.lit(1)).alias("cart_adds"), F.count_if("purchased").alias("purchased"))
    out = prods.join(views, "page_id", "left").join(adds, "page_id", "left")
    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select("product_id", "product_name", "product_category",
                      z("views").alias("views"), z("cart_adds").alias("cart_adds"),
                      (z("cart_adds") - z("purchased")).alias("abandoned"),
                      z("purchased").alias("purchased"))


def category_funnel(events: DataFrame, pages: DataFrame) -> DataFrame:
    funnel = product_funnel(events, pages)
    cats = pages.where(F.col("product_category").isNotNull()).select("product_category").distinct()
    sums = funnel.groupBy("product_category").agg(
        *[F.sum(c).alias(c) for c in ("views", "cart_adds", "abandoned", "purchased")])
    out = cats.join(sums, "product_category", "left")
    return out.select("product_category", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                            for c in ("views", "cart_adds", "abandoned",
                                                      "purchased")])


def funnel_leaders(events: DataFrame, pages: DataFrame) -> DataFrame:
    funnel = product_funnel(events, pages)
    stages = ["views", "cart_adds", "abandoned", "purchased"]
    long = funnel.select("product_id", "product_name", F.explode(F.array(*[
        F.struct(F.lit(s).alias("stage"), F.col(s).alias("stage_count")) for s in stages
    ])).alias("s")).select("s.stage", "product_id", "product_name", "s.stage_count")
    best = best_per_group(long, ["stage"], [-F.col("stage_count"), F.col("product_id")],
                          ["product_id", "product_name", "stage_count"])
    return best.select("stage", "product_id", "product_name", "stage_count")


def most_abandoned_product(events: DataFrame, pages: DataFrame) -> DataFrame:
    f = product_funnel(events, pages).where(F.col("cart_adds") > 0)
    best = f.orderBy((F.col("abandoned") / F.col("cart_adds")).desc(), "product_id").limit(1)
    return best.select("product_id", "product_name", "abandoned", "cart_adds",
                       round_ratio("abandoned", "cart_adds", 2, 100, 5).alias("abandon_pct"))


def best_view_to_purchase(events: DataFrame, pages: DataFrame) -> DataFrame:
    f = product_funnel(events, pages).where(F.col("views") > 0)
    best = f.orderBy((F.col("purchased") / F.col("views")).desc(), "product_id").limit(1)
    return best.select("product_id", "product_name", "views", "purchased",
                       round_ratio("purchased", "views", 2, 100, 7).alias("pct"))


def top_purchased_products(events: DataFrame, pages: DataFrame, k: int = 3) -> DataFrame:
    adds = _cart_adds_with_purchase(events).where("purchased").join(product_pages(pages),
                                                                  "page_id")
    counts = adds.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("purchases"))
    best = top_n(counts, [F.col("purchases").desc(), F.col("product_id").asc()], k,
                 "product_rank")
    names = best_per_group(product_pages(pages), ["product_id"], [F.col("page_id")],
                           ["product_name"])
    return best.join(names, "product_id", "left").select(
        "product_rank", "product_id", "product_name", "purchases")


def funnel_conversion_rates(events: DataFrame, pages: DataFrame) -> DataFrame:
    ev = events.where(F.col("event_type").isin(VIEW, CART_ADD)).join(product_pages(pages),
                                                                      "page_id")
    pairs = ev.groupBy("visit_id", "product_id").agg(
        F.max((F.col("event_type") == VIEW).cast("int")).alias("viewed"),
        F.max((F.col("event_type") == CART_ADD).cast("int")).alias("carted"))
    bought = purchase_visits(events).withColumn("_b", F.lit(True))
    viewed = pairs.where(F.col("viewed") == 1).join(bought, "visit_id", "left")
    t = viewed.agg(
        F.count(F.lit(1)).alias("viewed_pairs"),
        F.count_if(F.col("carted") == 1).alias("carted_pairs"),
        F.count_if((F.col("carted") == 1) & F.col("_b")).alias("purchased_pairs"))
    return t.select(
        F.col("viewed_pairs").cast("bigint"), F.col("carted_pairs").cast("bigint"),
        F.col("purchased_pairs").cast("bigint"),
        round_ratio("carted_pairs", "viewed_pairs", 2, 100, 5).alias("view_to_cart_pct"),
        round_ratio("purchased_pairs", "carted_pairs", 2, 100, 5).alias("cart_to_purchase_pct"))


def approx_daily_cookies(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct cookies per day (relative error ~rsd)."""
    return events.groupBy(F.to_date("event_time").alias("event_date")).agg(
        F.approx_count_distinct("cookie_id", rsd).cast("double").alias("cookies"))


# --- campaigns -------------------------------------------------------------

def campaign_days(campaigns: DataFrame) -> DataFrame:
    """One row per calendar day with its winning campaign (bounded, broadcast)."""
    days = expand_days(campaigns, "start_date", "end_date", "day")
    return resolve_calendar(days, ["day"], [-F.unix_timestamp(F.col("start_date").cast("timestamp")),
                                            F.col("campaign_id")],
                            ["campaign_id", "campaign_name"])


def campaign_product_days(campaigns: DataFrame) -> DataFrame:
    """One row per (day, product_id) with the winning campaign covering both."""
    rng = F.regexp_replace(F.col("products"), r"\s", "")
    lo = F.get(F.split(rng, "-"), F.lit(0)).try_cast("int")
    hi = F.get(F.split(rng, "-"), F.lit(1)).try_cast("int")
    with_products = expand_int_range(campaigns, lo, hi, "product_id")
    days = expand_days(with_products, "start_date", "end_date", "day")
    return resolve_calendar(days, ["day", "product_id"],
                            [-F.unix_timestamp(F.col("start_date").cast("timestamp")),
                             F.col("campaign_id")], ["campaign_id"])


def product_campaigns(events: DataFrame, pages: DataFrame, campaigns: DataFrame) -> DataFrame:
    ev = distinct_events(events, [VIEW, CART_ADD]).join(product_pages(pages), "page_id")
    per_day = ev.groupBy(F.to_date("event_time").alias("day"), "product_id").agg(
        F.count_if(F.col("event_type") == VIEW).alias("v"),
        F.count_if(F.col("event_type") == CART_ADD).alias("c"))
    joined = per_day.join(campaign_product_days(campaigns), ["day", "product_id"])
    return joined.groupBy("campaign_id", "product_id").agg(
        F.sum("v").cast("bigint").alias("views"), F.sum("c").cast("bigint").alias("cart_adds"))


def _visits(events: DataFrame) -> DataFrame:
    """Per visit: cookie of its first event, start, events of each kind, and purchase flag.

    ``events`` are distinct. Events are ordered by number, time, cookie and page.
    """
    return events.groupBy("visit_id").agg(
        F.min(F.struct("sequence_number", "event_time", "cookie_id")).getField("cookie_id")
        .alias("cookie_id"),
        F.min("event_time").alias("visit_start_time"),
        F.count_if(F.col("event_type") == VIEW).alias("page_views"),
        F.count_if(F.col("event_type") == CART_ADD).alias("cart_adds"),
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("purchase"),
        F.count_if(F.col("event_type") == IMPRESSION).alias("impressions"),
        F.count_if(F.col("event_type") == CLICK).alias("clicks"))


def _cookie_users(visitors: DataFrame) -> DataFrame:
    return visitors.groupBy("cookie_id").agg(F.min("user_id").alias("user_id"))


def visit_table(events: DataFrame, visitors: DataFrame, pages: DataFrame,
                campaigns: DataFrame) -> DataFrame:
    """One row per visit: user, start, event counts, purchase, campaign, cart products."""
    ev = distinct_events(events)
    names = pages.select("page_id", "page_name")
    carts = (ev.where((F.col("event_type") == CART_ADD) & F.col("page_id").isNotNull())
             .join(names, "page_id")
             .groupBy("visit_id").agg(
                 ordered_join([F.col(c) for c in ("sequence_number", "event_time", "cookie_id",
                                                  "page_id")], F.col("page_name"), ", ")
                 .alias("cart_products")))
    out = (_visits(ev).join(_cookie_users(visitors), "cookie_id", "left")
           .join(carts, "visit_id", "left")
           .join(campaign_days(campaigns), F.to_date("visit_start_time") == F.col("day"), "left"))
    return out.select("visit_id", "user_id", "visit_start_time",
                      F.col("page_views").cast("bigint"), F.col("cart_adds").cast("bigint"),
                      F.col("purchase").cast("int"), "campaign_name",
                      F.col("impressions").cast("bigint"), F.col("clicks").cast("bigint"),
                      "cart_products")


def impression_comparison(visits: DataFrame) -> DataFrame:
    """Visits are summed per campaign and user, then users are told apart and summed."""
    v = visits.where(F.col("user_id").isNotNull() & F.col("campaign_name").isNotNull())
    users = v.groupBy("campaign_name", "user_id").agg(
        F.max((F.col("impressions") > 0).cast("int")).alias("_imp"),
        F.count(F.lit(1)).alias("visits"), F.sum("page_views").alias("pv"),
        F.sum("cart_adds").alias("ca"), F.sum("purchase").alias("p"))
    group = F.when(F.col("_imp") == 1, "impression").otherwise("none")
    agg = users.groupBy("campaign_name", group.alias("user_group")).agg(
        F.count(F.lit(1)).alias("users"), *[F.sum(c).alias(c) for c in ("visits", "pv", "ca", "p")])
    return agg.select("campaign_name", "user_group", F.col("users").cast("bigint"),
                      F.col("visits").cast("bigint"),
                      round_ratio("pv", "visits", 2, 1, 10).alias("avg_page_views"),
                      round_ratio("ca", "visits", 2, 1, 10).alias("avg_cart_adds"),
                      round_ratio("p", "visits", 2, 100, 5).alias("purchase_pct"))


def campaign_uplift(events: DataFrame, visitors: DataFrame) -> DataFrame:
    """Purchase rate by the closest contact that users had with an ad."""
    users = _visits(distinct_events(events)).join(_cookie_users(visitors), "cookie_id") \
        .groupBy("user_id").agg(
        F.max((F.col("clicks") > 0).cast("int")).alias("c"),
        F.max((F.col("impressions") > 0).cast("int")).alias("i"),
        F.count(F.lit(1)).alias("visits"), F.sum("purchase").alias("p"))
    cohort = F.when(F.col("c") == 1, "clicked").when(F.col("i") == 1, "impression_only") \
        .otherwise("none")
    agg = users.groupBy(cohort.alias("cohort")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("visits").alias("visits"), F.sum("p").alias("p"))
    # There are three cohorts at most, so comparing them all is no work.
    rated = agg.select("cohort", F.col("users").cast("bigint"), F.col("visits").cast("bigint"),
                       round_ratio("p", "visits", 2, 100, 5).alias("purchase_pct"))
    base = F.max(F.when(F.col("cohort") == "none", F.col("purchase_pct"))).over(
        Window.partitionBy(F.lit(1)))
    return rated.select("cohort", "users", "visits", "purchase_pct",
                        (F.col("purchase_pct") - base).cast("decimal(6,2)").alias("uplift_pts"))


def campaign_scorecard(visits: DataFrame) -> DataFrame:
    v = visits.where(F.col("campaign_name").isNotNull())
    agg = v.groupBy("campaign_name").agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_if(F.col("impressions") > 0).alias("impression_visits"),
        F.count_if(F.col("clicks") > 0).alias("click_visits"),
        F.sum("purchase").alias("p"))
    return agg.select("campaign_name", F.col("visits").cast("bigint"),
                      F.col("impression_visits").cast("bigint"),
                      round_ratio("click_visits", "impression_visits", 2, 100, 7).alias("ctr_pct"),
                      round_ratio("p", "visits", 2, 100, 5).alias("purchase_pct"))


def campaign_visits(events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Visit-level counts and campaign without the user lookup (for scorecards)."""
    ev = distinct_events(events)
    per_visit = ev.groupBy("visit_id").agg(
        F.min("event_time").alias("visit_start_time"),
        F.count_if(F.col("event_type") == IMPRESSION).alias("impressions"),
        F.count_if(F.col("event_type") == CLICK).alias("clicks"),
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("purchase"))
    return per_visit.join(campaign_days(campaigns),
                          F.to_date("visit_start_time") == F.col("day"), "left")


def validate_events(events: DataFrame, pages: DataFrame):
    """Split raw events into (distinct good events with event_date, quarantine)."""
    known = (pages.select(F.col("page_id").alias("_known")).distinct())
    tagged = events.join(known, F.col("page_id") == F.col("_known"), "left")
    rules = [
        ("missing_page_id", F.col("page_id").isNull()),
        ("unknown_page_id", F.col("_known").isNull()),
        ("bad_event_type", F.col("event_type").isNull() | ~F.col("event_type").between(1, 5)),
        ("bad_sequence_number", F.col("sequence_number").isNull() | (F.col("sequence_number") < 1)),
        ("missing_event_time", F.col("event_time").isNull()),
    ]
    good, bad = split_quarantine(tagged, rules)
    good = drop_replays(good.drop("_known")).withColumn("event_date", F.to_date("event_time"))
    return good, bad.drop("_known")


# --- literal readings ---------------------------------------------------------
# Some questions also have a narrower, literal reading; these compute it on the
# same inputs and are published under ``<name>_as_written``.

def monthly_visits_as_written(events: DataFrame) -> DataFrame:
    """Distinct visits divided by the number of calendar months with events."""
    t = events.agg(F.count_distinct("visit_id").alias("v"),
                   F.count_distinct(F.trunc(F.to_date("event_time"), "month")).alias("m"))
    return t.select(F.col("v").cast("bigint").alias("visits"), F.col("m").cast("bigint").alias("months"),
                    round_ratio("v", "m", 2, 1, 18).alias("avg_visits"))


def checkout_dropoff_as_written(events: DataFrame) -> DataFrame:
    """Share of all visits with a cart add and no purchase."""
    per_visit = events.groupBy("visit_id").agg(
        F.max((F.col("event_type") == CART_ADD).cast("int")).alias("added"),
        F.max((F.col("event_type") == PURCHASE).cast("int")).alias("bought"))
    t = per_visit.agg(F.count(F.lit(1)).alias("visits"),
                      F.count_if((F.col("added") == 1) & (F.col("bought") == 0)).alias("dropped"))
    return t.select(F.col("visits").cast("bigint"), F.col("dropped").cast("bigint"),
                    round_ratio("dropped", "visits", 2, 100, 5).alias("pct"))


def top_pages_as_written(events: DataFrame, k: int = 3) -> DataFrame:
    """Pages ranked by all their stored events, replays included."""
    counts = events.groupBy("page_id").agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    return top_n(counts, [F.col("events").desc(), F.col("page_id").asc_nulls_last()], k,
                 "page_rank").select("page_rank", "page_id", "events")


def category_engagement_as_written(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Distinct visits with a view and with a cart add per category (NULL for other pages)."""
    cats = (pages.select("page_id", "product_category"))
    ev = events.where(F.col("event_type").isin(VIEW, CART_ADD)).join(cats, "page_id", "left")
    pairs = ev.select("product_category", "event_type", "visit_id").distinct()
    return pairs.groupBy("product_category").agg(
        F.count_if(F.col("event_type") == VIEW).cast("bigint").alias("view_visits"),
        F.count_if(F.col("event_type") == CART_ADD).cast("bigint").alias("cart_visits"))


def funnel_leaders_as_written(events: DataFrame, pages: DataFrame) -> DataFrame:
    """The one product with the most view, cart-add and purchase events together."""
    ev = events.where(F.col("event_type").isin(VIEW, CART_ADD, PURCHASE)).join(
        product_pages(pages), "page_id")
    counts = ev.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("events"))
    return counts.orderBy(F.col("events").desc(), "product_id").limit(1)


def most_abandoned_product_as_written(events: DataFrame, pages: DataFrame) -> DataFrame:
    """The product with the highest count of cart adds in visits without a purchase."""
    ev = events.where(F.col("event_type") == CART_ADD).join(
        purchase_visits(events), "visit_id", "left_anti").join(product_pages(pages), "page_id")
    counts = ev.groupBy("product_id").agg(F.count(F.lit(1)).cast("bigint").alias("abandoned"))
    return counts.orderBy(F.col("abandoned").desc(), "product_id").limit(1)


def best_view_to_purchase_as_written(events: DataFrame, pages: DataFrame) -> DataFrame:
    """Per product, the share of its viewing visits that purchased anything; the best one."""
    views = events.where(F.col("event_type") == VIEW).join(product_pages(pages), "page_id") \
        .select("product_id", "visit_id").distinct()
    bought = purchase_visits(events).withColumn("_b", F.lit(1))
    per = views.join(bought, "visit_id", "left").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("view_visits"), F.count("_b").alias("purchase_visits"))
    best = per.orderBy((F.col("purchase_visits") / F.col("view_visits")).desc(), "product_id").limit(1)
    return best.select("product_id", F.col("view_visits").cast("bigint"),
                       F.col("purchase_visits").cast("bigint"),
                       round_ratio("purchase_visits", "view_visits", 2, 100, 7).alias("pct"))


def cart_recovery(events: DataFrame, visitors: DataFrame, pages: DataFrame) -> DataFrame:
    """Products that known users left in a cart and have not bought from one since.

    The last bought cart add of every user and product is an aggregate, joined back to the
    adds that were left; no task has to order a user's events.
    """
    users = _cookie_users(visitors)
    products = pages.where(F.col("product_id").isNotNull())
    names = products.groupBy("product_id").agg(F.min_by("page_name", "page_id").alias("product_name"))
    adds = _cart_adds_with_purchase(events).join(products.select("page_id", "product_id"), "page_id") \
        .join(users, "cookie_id").select("user_id", "product_id", "event_time", "purchased")
    bought = adds.where("purchased").groupBy("user_id", "product_id").agg(
        F.max("event_time").alias("bought_at"))
    left = adds.where(~F.col("purchased")).join(bought, ["user_id", "product_id"], "left") \
        .where(F.col("bought_at").isNull() | (F.col("event_time") > F.col("bought_at")))
    return left.groupBy("user_id", "product_id").agg(
        F.count(F.lit(1)).alias("times_left"), F.max("event_time").alias("last_left_at")) \
        .join(names, "product_id").select("user_id", "product_id", "product_name", "times_left",
                                          "last_left_at")


def daily_cookie_sketches(events: DataFrame, precision: int = 14) -> DataFrame:
    """One mergeable sketch of the distinct cookies of every day.

    ``precision`` is the binary logarithm of the sketch's size; at 14 an estimate is off by
    about 0.8 percent.
    """
    return events.groupBy(F.to_date("event_time").alias("day")).agg(
        F.hll_sketch_agg("cookie_id", F.lit(precision)).alias("cookies"))


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Distinct cookies per day, week and month, from the daily sketches alone."""
    periods = F.array(*[F.struct(F.lit(name).alias("period"), start.alias("period_start"))
                        for name, start in (("day", F.col("day")), ("week", monday_of("day")),
                                            ("month", F.trunc("day", "month")))])
    return sketches.select("cookies", F.inline(periods)).groupBy("period", "period_start").agg(
        F.hll_sketch_estimate(F.hll_union_agg("cookies")).cast("double").alias("cookies"))
