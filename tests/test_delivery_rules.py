"""Delivery rules on hand-written order lines and trips (made-up rows for the test)."""

import datetime as dt

from casework.plans.delivery import analyses as A

T = dt.datetime(2020, 1, 1, 18, 0, 0)
LINES_DDL = ("order_id bigint, customer_id bigint, pizza_id int, exclusions string, extras string, "
             "order_time timestamp_ntz")
TRIPS_DDL = ("order_id bigint, runner_id bigint, pickup_time string, distance string, duration string, "
             "cancellation string")


def lines(spark, rows):
    return spark.createDataFrame(rows, LINES_DDL)


def trips(spark, rows):
    return spark.createDataFrame(rows, TRIPS_DDL)


def test_labels_and_ingredients(spark):
    df = lines(spark, [
        (1, 10, 1, "3", "1, 5", T),
        (2, 10, 2, "null", "", T),
        (3, 11, 1, "4", "1, 1", T),
    ])
    labels = {r.order_id: r.label for r in A.order_item_labels(df).collect()}
    assert labels == {1: "Meatlovers - Exclude Beef - Extra Bacon, Chicken", 2: "Vegetarian",
                      3: "Meatlovers - Exclude Cheese - Extra Bacon, Bacon"}
    ing = {r.order_id: r.ingredients for r in A.ingredient_lists(df).collect()}
    assert ing[1] == ("Meatlovers: 2xBacon, BBQ Sauce, Cheese, 2xChicken, Mushrooms, Pepperoni, "
                      "Salami")
    assert ing[2] == "Vegetarian: Cheese, Mushrooms, Onions, Peppers, Tomato Sauce, Tomatoes"
    assert ing[3] == ("Meatlovers: 3xBacon, BBQ Sauce, Beef, Chicken, Mushrooms, Pepperoni, "
                      "Salami")


def test_identical_lines_count_once_or_each_by_rule(spark):
    df = lines(spark, [(1, 10, 1, None, None, T), (1, 10, 1, None, None, T),
                       (2, 11, 2, "", "null", T)])
    tr = trips(spark, [(1, 7, "2020-01-01 18:20:00", "10km", "20 mins", "null"),
                       (2, 7, None, None, None, "Customer Cancellation")])
    counts = A.order_counts(df).collect()[0]
    assert (counts.pizzas, counts.orders) == (2, 2)
    assert {r.pizza_id: r.delivered for r in A.delivered_by_pizza(df, tr).collect()} == {1: 2}
    rev = A.delivery_revenue(df, tr).collect()[0]
    assert (float(rev.revenue), float(rev.runner_pay), float(rev.profit)) == (24.0, 3.0, 21.0)


def test_trip_cleaning(spark):
    tr = trips(spark, [(1, 7, "2020-01-01 18:20:00", "23.4 km", "120minutes", "  "),
                       (2, 8, "null", "null", "null", "Restaurant Cancellation"),
                       (3, 8, "2020-01-01 19:00:00", "5", "0", None)])
    rows = {r.order_id: r for r in A.clean_trips(tr).collect()}
    assert rows[1].delivered and rows[1].duration_min == 120 and float(rows[1].distance_km) == 23.4
    assert not rows[2].delivered and rows[2].pickup_time is None
    assert {r.order_id: r.km_per_min for r in A.delivery_speed(tr).collect()}[3] is None
    rates = {r.runner_id: float(r.success_pct) for r in A.runner_success_rate(tr).collect()}
    assert rates == {7: 100.0, 8: 50.0}


def test_menu_lookups(spark):
    df = lines(spark, [(1, 10, 1, None, None, T), (2, 10, 2, None, None, T)])
    common = sorted(r.topping_name for r in A.common_ingredients(df).collect())
    assert common == ["Cheese", "Mushrooms"]
    menu = {r.pizza_id: r for r in A.extend_menu(df).collect()}
    assert menu[3].pizza_name == "Supreme" and menu[3].toppings == ",".join(map(str, range(1, 13)))
    std = {r.pizza_id: r.standard_toppings for r in A.standard_ingredients(df).collect()}
    assert std[2] == "Cheese, Mushrooms, Onions, Peppers, Tomatoes, Tomato Sauce"


def test_ratings_validation_and_signups(spark):
    tr = trips(spark, [(1, 7, "2020-01-01 18:20:00", "1", "1", None),
                       (2, 7, None, None, None, "Customer Cancellation")])
    ratings = spark.createDataFrame([(1, 4), (1, 2), (2, 5), (1, 9), (3, 1)],
                                    "order_id bigint, rating int")
    good, bad = A.validate_ratings(ratings, tr)
    assert [tuple(r) for r in good.collect()] == [(1, 2)]
    assert sorted(r.quarantine_reason for r in bad.collect()) == [
        "not_delivered", "not_delivered", "rating_out_of_range", "second_rating"]
    runners = spark.createDataFrame([(1, dt.date(2021, 1, 1)), (2, dt.date(2021, 1, 8)),
                                     (3, dt.date(2021, 1, 14)), (4, dt.date(2020, 12, 31)),
                                     (5, None)],
                                    "runner_id bigint, registration_date date")
    got = {r.period: (r.period_start, r.runners) for r in A.signups_by_period(runners).collect()}
    assert got == {1: (dt.date(2021, 1, 1), 1), 2: (dt.date(2021, 1, 8), 2)}
    weeks = {tuple(r) for r in A.signups_by_monday_week(runners).collect()}
    assert weeks == {(dt.date(2020, 12, 28), 1), (dt.date(2021, 1, 4), 1), (dt.date(2021, 1, 11), 1)}


def test_leaderboard_shares_ranks_without_a_window_over_the_week(spark):
    orders = lines(spark, [(i, 10, 1, None, None, T) for i in range(6)])
    runs = trips(spark, [
        (0, 1, "2020-01-01 18:10:00", "10km", "20", None),
        (1, 2, "2020-01-01 18:10:00", "10km", "20", None),
        (2, 3, "2020-01-01 18:10:00", "10km", None, None),
        (3, 4, "2020-01-01 18:10:00", "5km", "20", None),
        (4, 5, "2020-01-01 18:10:00", "5km", "20", None),
        (5, 5, "2020-01-01 18:10:00", "5km", "20", None)])
    board = A.runner_leaderboard(orders, runs)
    assert {r.runner_id: r.week_rank for r in board.collect()} == {5: 1, 1: 2, 2: 2, 4: 4, 3: 5}
    assert " rank(" not in board._jdf.queryExecution().toString()
