"""Food delivery analyses over pizza order lines and runner trips.

Input text is dirty: "no change" arrives as NULL, '' or 'null'; distances and
durations carry units; cancellations use three spellings for "not cancelled".
``clean_trips`` and the list parsers turn that into typed columns once, with
built-in expressions only.

An order is delivered when its trip row is not cancelled. Identical order
lines cannot be told apart from two real pizzas; the order and customer counts
treat them as one (``distinct_lines``), while delivery, revenue and ingredient
totals count every line.

Lookups (pizza names, recipes, topping names, prices) are small constant maps
evaluated inside expressions, so they never need a join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casework.functions.dates import hour_start_ntz, monday_of, parse_datetime_ntz
from casework.functions.numeric import round_ratio
from casework.functions.text import clean_label, first_decimal, first_whole_number, id_list
from casework.operators.ranking import best_per_group
from casework.operators.sequence import tied_ranks
from casework.sources.sinks import split_quarantine

# Pizza names by pizza_id.
PIZZA_NAMES = {1: "Meatlovers", 2: "Vegetarian"}
# Standard toppings of each pizza, by topping id.
RECIPES = {1: [1, 2, 3, 4, 5, 6, 8, 10], 2: [4, 6, 7, 9, 11, 12]}
# Topping names by topping id.
TOPPING_NAMES = {1: "Bacon", 2: "BBQ Sauce", 3: "Beef", 4: "Cheese", 5: "Chicken",
                 6: "Mushrooms", 7: "Onions", 8: "Pepperoni", 9: "Peppers", 10: "Salami",
                 11: "Tomatoes", 12: "Tomato Sauce"}
# Menu prices by pizza_id; any other pizza costs DEFAULT_PRICE.
PRICES = {1: 12}
DEFAULT_PRICE = 10
EXTRA_FEE = 1
RUNNER_RATE_PER_KM = "0.30"


def _map(d: dict) -> Column:
    return F.create_map(*[F.lit(x) for kv in sorted(d.items()) for x in kv])


def pizza_name(pizza_id: Column, fallback_to_id: bool = False) -> Column:
    name = _map(PIZZA_NAMES)[pizza_id]
    return F.coalesce(name, pizza_id.cast("string")) if fallback_to_id else name


def topping_name(topping_id: Column, fallback_to_id: bool = False) -> Column:
    name = _map(TOPPING_NAMES)[topping_id]
    return F.coalesce(name, topping_id.cast("string")) if fallback_to_id else name


def recipe(pizza_id: Column) -> Column:
    recipes = F.create_map(*[x for k, v in sorted(RECIPES.items())
                             for x in (F.lit(k), F.array(*[F.lit(i) for i in v]))])
    return F.coalesce(recipes[pizza_id], F.array().cast("array<int>"))


# --- cleaning --------------------------------------------------------------

def clean_trips(trips: DataFrame) -> DataFrame:
    """Typed pickup time, kilometres, minutes, cancellation and delivered flag."""
    pickup = parse_datetime_ntz("pickup_time")
    cancellation = clean_label("cancellation")
    return trips.select(
        "order_id", "runner_id", pickup.alias("pickup_time"),
        first_decimal("distance", 8, 2).alias("distance_km"),
        first_whole_number("duration").alias("duration_min"),
        cancellation.alias("cancellation"), cancellation.isNull().alias("delivered"))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One copy of each identical raw line (NULLs compare equal)."""
    return lines.dropDuplicates()


def parse_lines(lines: DataFrame) -> DataFrame:
    """Exclusions and extras as ``array<int>`` (never NULL), other columns as given."""
    return lines.select("order_id", "customer_id", "pizza_id",
                        id_list("exclusions").alias("exclusions"),
                        id_list("extras").alias("extras"), "order_time")


def clean_lines(lines: DataFrame) -> DataFrame:
    return parse_lines(distinct_lines(lines))


def delivered_orders(trips: DataFrame) -> DataFrame:
    return clean_trips(trips).where("delivered")


def delivered_lines(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Lines of delivered orders (a semi join; lines keep their multiplicity)."""
    return lines.join(delivered_orders(trips).select("order_id"), "order_id", "left_semi")


# --- counts ----------------------------------------------------------------

def order_counts(lines: DataFrame) -> DataFrame:
    d = distinct_lines(lines)
    per_order = d.groupBy("order_id").agg(F.count(F.lit(1)).alias("n"))
    return per_order.agg(F.sum("n").cast("bigint").alias("pizzas"),
                         F.count(F.lit(1)).cast("bigint").alias("orders"))


def deliveries_per_runner(trips: DataFrame) -> DataFrame:
    return delivered_orders(trips).groupBy("runner_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"))


def delivered_by_pizza(lines: DataFrame, trips: DataFrame) -> DataFrame:
    counts = delivered_lines(lines, trips).groupBy("pizza_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("delivered"))
    return counts.select("pizza_id", pizza_name(F.col("pizza_id")).alias("pizza_name"),
                         "delivered")


def pizzas_by_customer(lines: DataFrame) -> DataFrame:
    return distinct_lines(lines).groupBy("customer_id", "pizza_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("pizzas"))


def largest_delivered_order(lines: DataFrame, trips: DataFrame) -> DataFrame:
    per_order = delivered_lines(distinct_lines(lines), trips).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("pizzas"))
    return per_order.orderBy(F.col("pizzas").desc(), "order_id").limit(1)


def changed_pizzas(lines: DataFrame, trips: DataFrame) -> DataFrame:
    parsed = parse_lines(delivered_lines(distinct_lines(lines), trips))
    has_x = F.size("exclusions") > 0
    has_e = F.size("extras") > 0
    return parsed.groupBy("customer_id").agg(
        F.count_if(has_x | has_e).cast("bigint").alias("changed"),
        F.count_if(~(has_x | has_e)).cast("bigint").alias("unchanged"),
        F.count_if(has_x & has_e).cast("bigint").alias("both_changes"))


def order_volume_by_time(lines: DataFrame) -> DataFrame:
    d = distinct_lines(lines)
    buckets = d.select(F.explode(F.array(
        F.struct(F.lit("hour").alias("unit"), F.hour("order_time").alias("bucket")),
        F.struct(F.lit("weekday").alias("unit"), F.dayofweek("order_time").alias("bucket")),
    )).alias("b")).select("b.unit", F.col("b.bucket").cast("int").alias("bucket"))
    return buckets.groupBy("unit", "bucket").agg(F.count(F.lit(1)).cast("bigint").alias("pizzas"))


def signups_by_period(runners: DataFrame, anchor: str = "2021-01-01", days: int = 7) -> DataFrame:
    """Runners registering in each ``days``-long period counted from ``anchor``.

    ``runners`` has ``runner_id`` and ``registration_date``. Period 1 starts on
    the anchor; earlier registrations do not count.
    """
    a = F.to_date(F.lit(anchor))
    period = (F.floor(F.datediff(F.col("registration_date"), a) / days) + 1).cast("int")
    per = runners.where(F.col("registration_date") >= a).select(
        "runner_id", period.alias("period")).distinct()
    out = per.groupBy("period").agg(F.count(F.lit(1)).cast("bigint").alias("runners"))
    return out.select("period", F.date_add(a, (F.col("period") - 1) * days).alias("period_start"),
                      "runners")


def signups_by_monday_week(runners: DataFrame, since: str = "2021-01-01") -> DataFrame:
    """Runners registering in each week from Monday to Sunday, from ``since`` on."""
    week = F.trunc("registration_date", "week").alias("registration_week")
    return runners.where(F.col("registration_date") >= F.to_date(F.lit(since))).groupBy(week).agg(
        F.countDistinct("runner_id").alias("runner_count"))


# --- times, distances, speeds ---------------------------------------------

def _delivered_with_order(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Delivered orders with their customer, order time and line count."""
    per_order = lines.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"), F.min("order_time").alias("order_time"),
        F.count(F.lit(1)).alias("pizzas"))
    return delivered_orders(trips).join(per_order, "order_id")


def _wait_micros() -> Column:
    return F.timestamp_diff("MICROSECOND", F.col("order_time"), F.col("pickup_time"))


def pickup_minutes_per_runner(lines: DataFrame, trips: DataFrame) -> DataFrame:
    d = _delivered_with_order(lines, trips).where(F.col("pickup_time").isNotNull())
    per_runner = d.groupBy("runner_id").agg(F.sum(_wait_micros()).alias("us"),
                                            F.count(F.lit(1)).alias("n"))
    return per_runner.select("runner_id", round_ratio(
        "us", F.col("n") * F.lit(60_000_000), 2).cast("double").alias("avg_pickup_minutes"))


def prep_time_by_size(lines: DataFrame, trips: DataFrame) -> DataFrame:
    d = _delivered_with_order(lines, trips).where(F.col("pickup_time").isNotNull()).select(
        F.col("pizzas").cast("bigint").alias("size"), _wait_micros().alias("us"))
    corr = d.agg(F.corr(F.col("size").cast("double"),
                        (F.col("us") / F.lit(60_000_000.0))).alias("correlation"))
    per_size = d.groupBy("size").agg(F.count(F.lit(1)).alias("orders"), F.sum("us").alias("us"))
    out = per_size.crossJoin(F.broadcast(corr))
    return out.select("size", F.col("orders").cast("bigint"),
                      round_ratio("us", F.col("orders") * F.lit(60_000_000), 2).cast("double")
                      .alias("avg_prep_minutes"), "correlation")


def average_distance_per_customer(lines: DataFrame, trips: DataFrame) -> DataFrame:
    d = _delivered_with_order(lines, trips).where(F.col("distance_km").isNotNull())
    per = d.groupBy("customer_id").agg(F.sum("distance_km").alias("s"),
                                       F.count(F.lit(1)).alias("n"))
    return per.select("customer_id", round_ratio("s", "n", 2, 1, 10).alias("avg_distance_km"))


def delivery_time_range(trips: DataFrame) -> DataFrame:
    d = delivered_orders(trips).where(F.col("duration_min").isNotNull())
    t = d.agg(F.max("duration_min").alias("longest"), F.min("duration_min").alias("shortest"))
    return t.select(F.col("longest").cast("int"), F.col("shortest").cast("int"),
                    (F.col("longest") - F.col("shortest")).cast("int").alias("range_min"))


def delivery_speed(trips: DataFrame) -> DataFrame:
    d = delivered_orders(trips)
    return d.select("order_id", "runner_id", "distance_km", "duration_min",
                    round_ratio("distance_km", "duration_min", 2, 1, 10).alias("km_per_min"))


def runner_success_rate(trips: DataFrame) -> DataFrame:
    per = clean_trips(trips).groupBy("runner_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("assigned"),
        F.count_if("delivered").cast("bigint").alias("delivered"))
    return per.select("runner_id", "assigned", "delivered",
                      F.coalesce(round_ratio("delivered", "assigned", 1, 100, 4),
                                 F.lit(0).cast("decimal(4,1)")).alias("success_pct"))


def delivery_order_report(lines: DataFrame, trips: DataFrame) -> DataFrame:
    d = _delivered_with_order(lines, trips)
    return d.select(
        "order_id", "customer_id", "runner_id", "order_time", "pickup_time",
        F.timestamp_diff("MINUTE", F.col("order_time"), F.col("pickup_time")).cast("bigint")
        .alias("pickup_minutes"),
        "duration_min", "distance_km",
        round_ratio(F.col("distance_km") * 60, "duration_min", 2, 1, 10).alias("speed_kmh"),
        F.col("pizzas").cast("bigint"))


# --- toppings --------------------------------------------------------------

def top_topping_changes(lines: DataFrame) -> DataFrame:
    parsed = clean_lines(lines)
    items = parsed.select(F.explode(F.array(
        F.struct(F.lit("extra").alias("kind"), F.col("extras").alias("ids")),
        F.struct(F.lit("exclusion").alias("kind"), F.col("exclusions").alias("ids")),
    )).alias("k")).select("k.kind", F.explode("k.ids").alias("topping_id"))
    counts = items.groupBy("kind", "topping_id").agg(F.count(F.lit(1)).alias("times"))
    best = best_per_group(counts, ["kind"], [-F.col("times"), F.col("topping_id")],
                          ["topping_id", "times"])
    return best.select("kind", "topping_id", topping_name(F.col("topping_id")).alias("topping_name"),
                       F.col("times").cast("bigint"))


def order_item_labels(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines)

    def names(c: str) -> Column:
        return F.array_join(F.transform(c, lambda x: topping_name(x, True)), ", ")

    label = F.concat(
        pizza_name(F.col("pizza_id"), True),
        F.when(F.size("exclusions") > 0, F.concat(F.lit(" - Exclude "), names("exclusions")))
        .otherwise(F.lit("")),
        F.when(F.size("extras") > 0, F.concat(F.lit(" - Extra "), names("extras")))
        .otherwise(F.lit("")))
    return parsed.select("order_id", "customer_id", "pizza_id", label.alias("label"))


def _topping_counts(parsed: DataFrame) -> Column:
    """Per line: array of (topping_id, count) for toppings with count >= 1."""
    rec = recipe(F.col("pizza_id"))
    ids = F.array_distinct(F.concat(rec, F.col("extras")))
    counts = F.transform(ids, lambda t: F.struct(
        t.alias("topping_id"),
        (F.when(F.array_contains(rec, t) & ~F.array_contains(F.col("exclusions"), t), 1)
         .otherwise(0) + F.size(F.filter(F.col("extras"), lambda x: x == t))).alias("n")))
    return F.filter(counts, lambda s: s["n"] >= 1)


def ingredient_lists(lines: DataFrame) -> DataFrame:
    parsed = parse_lines(lines)
    named = F.transform(_topping_counts(parsed), lambda s: F.struct(
        F.lower(topping_name(s["topping_id"], True)).alias("k"),
        topping_name(s["topping_id"], True).alias("name"), s["n"].alias("n")))
    text = F.transform(F.sort_array(named), lambda s: F.when(
        s["n"] >= 2, F.concat(s["n"].cast("string"), F.lit("x"), s["name"])).otherwise(s["name"]))
    ingredients = F.concat(pizza_name(F.col("pizza_id"), True), F.lit(": "),
                           F.array_join(text, ", "))
    return parsed.select("order_id", "pizza_id", ingredients.alias("ingredients"))


def ingredient_usage(lines: DataFrame, trips: DataFrame) -> DataFrame:
    parsed = parse_lines(delivered_lines(lines, trips))
    items = parsed.select(F.explode(_topping_counts(parsed)).alias("t")).select(
        "t.topping_id", "t.n")
    out = items.groupBy("topping_id").agg(F.sum("n").cast("bigint").alias("quantity")).where(
        F.col("quantity") > 0)
    return out.select("topping_id", topping_name(F.col("topping_id")).alias("topping_name"),
                      "quantity")


def standard_ingredients(lines: DataFrame) -> DataFrame:
    """Each ordered pizza's standard topping names, in recipe order."""
    pizzas = lines.select("pizza_id").distinct()
    names = F.transform(recipe(F.col("pizza_id")), lambda t: topping_name(t, True))
    return pizzas.select("pizza_id", pizza_name(F.col("pizza_id")).alias("pizza_name"),
                         F.array_join(names, ", ").alias("standard_toppings"))


def common_ingredients(lines: DataFrame) -> DataFrame:
    """Toppings found in the recipe of every ordered pizza."""
    pizzas = lines.select("pizza_id").distinct()
    per = pizzas.select("pizza_id", F.explode(recipe(F.col("pizza_id"))).alias("topping_id"))
    n = pizzas.agg(F.count(F.lit(1)).alias("_n"))
    counts = per.groupBy("topping_id").agg(F.count(F.lit(1)).alias("c")).crossJoin(F.broadcast(n))
    return counts.where(F.col("c") == F.col("_n")).select(
        "topping_id", topping_name(F.col("topping_id")).alias("topping_name"))


def extend_menu(lines: DataFrame, new_name: str = "Supreme") -> DataFrame:
    """The catalogue of ordered pizzas plus a new pizza carrying every topping."""
    pizzas = lines.select("pizza_id").distinct()
    menu = pizzas.select("pizza_id", pizza_name(F.col("pizza_id"), True).alias("pizza_name"),
                         recipe(F.col("pizza_id")).alias("toppings"))
    new_id = pizzas.agg((F.coalesce(F.max("pizza_id"), F.lit(0)) + 1).alias("pizza_id"))
    every = F.array(*[F.lit(i) for i in sorted(TOPPING_NAMES)])
    added = new_id.select("pizza_id", F.lit(new_name).alias("pizza_name"), every.alias("toppings"))
    out = menu.unionByName(added)
    return out.select("pizza_id", "pizza_name",
                      F.array_join(F.transform("toppings", lambda x: x.cast("string")), ",")
                      .alias("toppings"),
                      F.array_join(F.transform("toppings", lambda t: topping_name(t, True)), ", ")
                      .alias("topping_names"))


# --- money -----------------------------------------------------------------

def delivery_revenue(lines: DataFrame, trips: DataFrame) -> DataFrame:
    parsed = parse_lines(delivered_lines(lines, trips))
    price = F.coalesce(_map(PRICES)[F.col("pizza_id")], F.lit(DEFAULT_PRICE))
    rev = parsed.agg(F.sum(price).alias("r"),
                     F.sum(F.size("extras") * EXTRA_FEE).alias("x"))
    pay = delivered_orders(trips).agg(
        F.sum(F.coalesce(F.col("distance_km"), F.lit(0)) *
              F.lit(RUNNER_RATE_PER_KM).cast("decimal(3,2)")).alias("p"))
    t = rev.crossJoin(pay)
    r = F.coalesce(F.col("r"), F.lit(0)).cast("decimal(22,2)")
    x = F.coalesce(F.col("x"), F.lit(0)).cast("decimal(22,2)")
    p = F.coalesce(F.col("p"), F.lit(0)).cast("decimal(22,2)")
    return t.select(r.alias("revenue"), (r + x).cast("decimal(22,2)").alias("revenue_with_extras"),
                    p.alias("runner_pay"), (r - p).cast("decimal(22,2)").alias("profit"))


def validate_ratings(ratings: DataFrame, trips: DataFrame):
    """Keep one valid 1-5 rating per delivered order; quarantine the rest.

    ``ratings`` has ``order_id`` and ``rating``. A rating is bad when the order
    was not delivered, the rating is NULL or outside 1-5, or a second rating for
    the same order (the lowest valid value is kept, so reruns agree).
    """
    delivered = delivered_orders(trips).select(F.col("order_id").alias("_d"))
    tagged = ratings.join(delivered, F.col("order_id") == F.col("_d"), "left")
    good, bad = split_quarantine(tagged, [
        ("missing_order_id", F.col("order_id").isNull()),
        ("not_delivered", F.col("_d").isNull()),
        ("rating_out_of_range", F.col("rating").isNull() | ~F.col("rating").between(1, 5)),
    ])
    good = good.drop("_d")
    kept = good.groupBy("order_id").agg(F.min("rating").alias("rating"))
    # Every further row of an order is a second rating, equal ones too.
    order = Window.partitionBy("order_id").orderBy("rating", *[
        c for c in good.columns if c not in ("order_id", "rating")])
    second = good.withColumn("_n", F.row_number().over(order)).where("_n > 1").drop("_n") \
        .withColumn("quarantine_reason", F.lit("second_rating"))
    return (kept.select("order_id", F.col("rating").cast("int")),
            bad.drop("_d").unionByName(second))


# --- literal readings (published as ``<name>_as_written``) ---------------------

def largest_order_as_written(lines: DataFrame) -> DataFrame:
    """The order with the most distinct lines, delivered or not."""
    per_order = distinct_lines(lines).groupBy("order_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("pizzas"))
    return per_order.orderBy(F.col("pizzas").desc(), "order_id").limit(1)


def mean_delivery_minutes(trips: DataFrame) -> DataFrame:
    """Mean duration of delivered trips, one decimal."""
    d = delivered_orders(trips).where(F.col("duration_min").isNotNull())
    t = d.agg(F.sum("duration_min").alias("s"), F.count(F.lit(1)).alias("n"))
    return t.select(round_ratio("s", "n", 1, 1, 10).alias("avg_min"))


def mean_delivery_distance(trips: DataFrame) -> DataFrame:
    """Mean distance of delivered trips, one decimal."""
    d = delivered_orders(trips).where(F.col("distance_km").isNotNull())
    t = d.agg(F.sum("distance_km").alias("s"), F.count(F.lit(1)).alias("n"))
    return t.select(round_ratio("s", "n", 1, 1, 10).alias("avg_km"))


def runner_leaderboard(lines: DataFrame, trips: DataFrame) -> DataFrame:
    """Per runner and Monday week of the order: trips, deliveries, success, speed and rank.

    Trips without order lines have no week and are left out. Rank is by
    delivered orders, then success rate, then mean speed (all descending),
    with equal values sharing a rank.
    """
    week = lines.groupBy("order_id").agg(
        monday_of(F.min("order_time")).alias("week_start"))
    t = clean_trips(trips).join(week, "order_id")
    speed = F.when(F.col("delivered") & (F.col("duration_min") > 0),
                   F.col("distance_km") * 60 / F.col("duration_min"))
    per = t.groupBy("week_start", "runner_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if("delivered").alias("delivered"),
        F.sum(F.when(speed.isNotNull(), F.col("distance_km"))).alias("km"),
        F.sum(F.when(speed.isNotNull(), F.col("duration_min"))).alias("mins"))
    per = per.select("week_start", "runner_id", F.col("trips").cast("bigint"),
                     F.col("delivered").cast("bigint"),
                     round_ratio("delivered", "trips", 1, 100, 4).alias("success_pct"),
                     round_ratio(F.col("km") * 60, "mins", 2, 1, 10).alias("avg_speed_kmh"))
    # Ascending order of these puts the best first and unknown speeds last.
    scored = per.select("*", (-F.col("delivered")).alias("_delivered"),
                        (-F.col("success_pct")).alias("_success"),
                        F.col("avg_speed_kmh").isNull().alias("_unknown"),
                        (-F.col("avg_speed_kmh")).alias("_speed"))
    ranked = tied_ranks(scored, ["week_start"], ["_delivered", "_success", "_unknown", "_speed"],
                        ["runner_id"], "week_rank")
    return ranked.select(*per.columns, F.col("week_rank").cast("int"))


def fulfilment_sla(lines: DataFrame, trips: DataFrame, pickup_minutes: int = 15,
                   delivery_minutes: int = 30) -> DataFrame:
    """Per Monday week and runner: share of delivered orders meeting two service levels.

    Orders are delivered orders with lines and a pickup time. Pickup on time:
    pickup within ``pickup_minutes`` of the order. Delivered on time: pickup
    wait plus trip duration within ``delivery_minutes``; only orders with a
    known duration enter that share.
    """
    d = _delivered_with_order(lines, trips).where(F.col("pickup_time").isNotNull())
    wait_s = F.timestamp_diff("SECOND", F.col("order_time"), F.col("pickup_time"))
    total_s = wait_s + F.col("duration_min") * 60
    per = d.groupBy(monday_of("order_time").alias("week_start"), "runner_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(wait_s <= pickup_minutes * 60).alias("pickup_ok"),
        F.count(F.col("duration_min")).alias("timed"),
        F.count_if(total_s <= delivery_minutes * 60).alias("delivery_ok"))
    return per.select("week_start", "runner_id", F.col("orders").cast("bigint"),
                      round_ratio("pickup_ok", "orders", 1, 100, 4).alias("pickup_sla_pct"),
                      F.col("timed").cast("bigint").alias("timed_orders"),
                      round_ratio("delivery_ok", "timed", 1, 100, 4).alias("delivery_sla_pct"))


def peak_load(trips: DataFrame) -> DataFrame:
    """Per clock hour: deliveries and runners under way, and the most at one moment.

    A delivery runs from its pickup until its duration has passed, the end excluded, and
    counts in every hour it touches. Within an hour, starts and ends are summed per second
    before their running total is taken, so an hour is never more than 3,601 rows however
    many deliveries it has. Deliveries from the hour before start with the hour.
    """
    end = F.col("pickup_time") + F.make_dt_interval(mins=F.col("duration_min"))
    runs = delivered_orders(trips).where(
        F.col("pickup_time").isNotNull() & (F.col("duration_min") > 0)).select(
        "runner_id", "pickup_time", end.alias("end"))
    last_moment = F.col("end") - F.expr("INTERVAL 1 SECOND")
    hours = runs.withColumn("hour_start", F.explode(F.sequence(
        hour_start_ntz("pickup_time"), hour_start_ntz(last_moment), F.expr("INTERVAL 1 HOUR"))))
    totals = hours.groupBy("hour_start").agg(F.count(F.lit(1)).alias("deliveries"),
                                             F.count_distinct("runner_id").alias("runners"))
    next_hour = F.col("hour_start") + F.expr("INTERVAL 1 HOUR")
    changes = F.array(
        F.struct(F.greatest("pickup_time", "hour_start").alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("end", next_hour).alias("at"), F.lit(-1).alias("change")))
    moments = hours.select("hour_start", F.inline(changes)).groupBy("hour_start", "at").agg(
        F.sum("change").alias("change"))
    so_far = Window.partitionBy("hour_start").orderBy("at")
    peaks = moments.withColumn("under_way", F.sum("change").over(so_far)).groupBy(
        "hour_start").agg(F.max("under_way").alias("peak"))
    return totals.join(peaks, "hour_start").select("hour_start", "deliveries", "runners", "peak")
