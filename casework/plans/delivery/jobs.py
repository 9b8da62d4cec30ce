"""Delivery jobs: ``job(spark, data_dir)`` over pizza_lines and runner_trips."""

from __future__ import annotations

from casework.plans.delivery import analyses as A
from casework.plans.jobrun import publish
from casework.sources.tables import read_table


def _lines(spark, data_dir):
    return read_table(spark, data_dir, "pizza_lines")


def _trips(spark, data_dir):
    return read_table(spark, data_dir, "runner_trips")


def order_counts(spark, data_dir):
    return A.order_counts(_lines(spark, data_dir))


def deliveries_per_runner(spark, data_dir):
    return A.deliveries_per_runner(_trips(spark, data_dir))


def delivered_by_pizza(spark, data_dir):
    return A.delivered_by_pizza(_lines(spark, data_dir), _trips(spark, data_dir))


def pizzas_by_customer(spark, data_dir):
    return A.pizzas_by_customer(_lines(spark, data_dir))


def largest_delivered_order(spark, data_dir):
    return A.largest_delivered_order(_lines(spark, data_dir), _trips(spark, data_dir))


def changed_pizzas(spark, data_dir):
    return A.changed_pizzas(_lines(spark, data_dir), _trips(spark, data_dir))


def order_volume_by_time(spark, data_dir):
    return A.order_volume_by_time(_lines(spark, data_dir))


def pickup_minutes_per_runner(spark, data_dir):
    return A.pickup_minutes_per_runner(_lines(spark, data_dir), _trips(spark, data_dir))


def prep_time_by_size(spark, data_dir):
    return A.prep_time_by_size(_lines(spark, data_dir), _trips(spark, data_dir))


def average_distance_per_customer(spark, data_dir):
    return A.average_distance_per_customer(_lines(spark, data_dir), _trips(spark, data_dir))


def delivery_time_range(spark, data_dir):
    return A.delivery_time_range(_trips(spark, data_dir))


def delivery_speed(spark, data_dir):
    return A.delivery_speed(_trips(spark, data_dir))


def runner_success_rate(spark, data_dir):
    return A.runner_success_rate(_trips(spark, data_dir))


def top_topping_changes(spark, data_dir):
    return A.top_topping_changes(_lines(spark, data_dir))


def order_item_labels(spark, data_dir):
    return A.order_item_labels(_lines(spark, data_dir))


def ingredient_lists(spark, data_dir):
    return A.ingredient_lists(_lines(spark, data_dir))


def ingredient_usage(spark, data_dir):
    return A.ingredient_usage(_lines(spark, data_dir), _trips(spark, data_dir))


def delivery_revenue(spark, data_dir):
    return A.delivery_revenue(_lines(spark, data_dir), _trips(spark, data_dir))


def standard_ingredients(spark, data_dir):
    return A.standard_ingredients(_lines(spark, data_dir))


def common_ingredients(spark, data_dir):
    return A.common_ingredients(_lines(spark, data_dir))


def extend_menu(spark, data_dir):
    return A.extend_menu(_lines(spark, data_dir))


def clean_runner_trips(spark, data_dir, out_dir: str | None = None):
    """Publish the typed deliveries table."""
    return publish(spark, "clean_runner_trips", A.clean_trips(_trips(spark, data_dir)),
                   out_dir=out_dir, source=data_dir)


def clean_pizza_lines(spark, data_dir, out_dir: str | None = None):
    """Publish the deduplicated order lines with parsed topping lists."""
    return publish(spark, "clean_pizza_lines", A.clean_lines(_lines(spark, data_dir)),
                   out_dir=out_dir, source=data_dir)


def delivery_order_report(spark, data_dir, out_dir: str | None = None):
    """Publish one row per delivered order."""
    return publish(spark, "delivery_order_report",
                   A.delivery_order_report(_lines(spark, data_dir), _trips(spark, data_dir)),
                   out_dir=out_dir, source=data_dir)


def largest_delivered_order_as_written(spark, data_dir):
    return A.largest_order_as_written(_lines(spark, data_dir))


def pickup_minutes_per_runner_as_written(spark, data_dir):
    return A.mean_delivery_minutes(_trips(spark, data_dir))


def average_distance_per_customer_as_written(spark, data_dir):
    return A.mean_delivery_distance(_trips(spark, data_dir))


def standard_ingredients_as_written(spark, data_dir):
    return A.common_ingredients(_lines(spark, data_dir))


def runner_leaderboard(spark, data_dir):
    return A.runner_leaderboard(_lines(spark, data_dir), _trips(spark, data_dir))


def order_fulfilment_sla(spark, data_dir):
    return A.fulfilment_sla(_lines(spark, data_dir), _trips(spark, data_dir))


def runner_signups_by_week(spark, data_dir):
    """Runners registering in each 7-day period from 2021-01-01."""
    return A.signups_by_period(read_table(spark, data_dir, "runners"), "2021-01-01", 7)


def runner_signups_by_week_as_written(spark, data_dir):
    """Runners registering in each week from Monday to Sunday, from 2021-01-01 on."""
    return A.signups_by_monday_week(read_table(spark, data_dir, "runners"), "2021-01-01")


def delivery_ratings(spark, data_dir, out_dir: str | None = None):
    """One valid customer rating for each delivered order; publishes the table."""
    good, bad = A.validate_ratings(read_table(spark, data_dir, "ratings"),
                                   read_table(spark, data_dir, "runner_trips"))
    return publish(spark, "delivery_ratings", good, quarantine=bad, out_dir=out_dir,
                   source=data_dir)


def peak_delivery_load(spark, data_dir):
    return A.peak_load(_trips(spark, data_dir))
