"""Lookup of jobs by name across the domain packages, with one-line descriptions.

Every job is a function ``job(spark, data_dir) -> DataFrame`` defined in a
domain's ``jobs`` module under the name of the result it produces.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from casework.plans.reference import DOMAINS

STREAMING = {
    "stream_page_activity": ("casework.streaming.page_activity", "stream_page_activity"),
    "current_plan_upsert": ("casework.streaming.plan_upsert", "current_plan_upsert"),
    "stream_account_balances": ("casework.streaming.account_balances", "stream_account_balances"),
}

DESCRIPTIONS = {
    # clickstream
    "user_cookie_stats": "Users and mean distinct cookies per user.",
    "monthly_visits": "Distinct visits per calendar month of their first event.",
    "events_by_type": "Distinct events per event type, with the type name.",
    "purchase_visit_rate": "Share of visits that contain a purchase.",
    "checkout_dropoff": "Share of visits that viewed the checkout page and did not buy.",
    "top_pages": "The three most viewed pages.",
    "category_engagement": "Page views and cart adds per product category.",
    "top_purchased_products": "The three products most often added to cart in purchasing visits.",
    "product_funnel": "Per product page: views, cart adds, abandoned and purchased cart adds.",
    "category_funnel": "The product funnel summed per category.",
    "funnel_leaders": "The leading product at each funnel stage.",
    "most_abandoned_product": "The product with the highest abandon rate once added to cart.",
    "best_view_to_purchase": "The product with the highest purchases per view.",
    "funnel_conversion_rates": "View-to-cart and cart-to-purchase conversion of visit-product pairs.",
    "product_campaigns": "Product views and cart adds attributed to the campaign running for that product and day.",
    "impression_comparison": "Per campaign, visits of users who saw an ad impression against those who did not.",
    "campaign_uplift": "Purchase rate of users who clicked, only saw, or never saw an ad, and uplift over the last.",
    "campaign_scorecard": "Per campaign: visits, impression reach, click-through and purchase rate.",
    "approx_daily_cookies": "Approximate distinct cookies per day (HyperLogLog++).",
    "ingest_web_events": "Validated, de-duplicated event table by event date, with a quarantine.",
    "campaign_visit_table": "One row per visit: user, start, event counts, purchase, campaign, cart products.",
    "stream_page_activity": "Streaming per-page hourly views, cart adds and purchases.",
    # delivery
    "order_counts": "Distinct order lines and distinct orders.",
    "deliveries_per_runner": "Delivered trips per runner.",
    "delivered_by_pizza": "Delivered pizzas per pizza type.",
    "pizzas_by_customer": "Pizzas of each type per customer.",
    "largest_delivered_order": "The delivered order with the most pizzas.",
    "changed_pizzas": "Per customer, delivered pizzas with changes, without, and with both kinds.",
    "order_volume_by_time": "Pizzas by hour of day and by weekday.",
    "runner_signups_by_week": "Runners registering in each 7-day period from an anchor date.",
    "runner_signups_by_week_as_written": "Runners registering in each Monday week from 2021 on.",
    "pickup_minutes_per_runner": "Mean minutes from order to pickup per runner.",
    "prep_time_by_size": "Mean preparation minutes per order size, and their correlation.",
    "average_distance_per_customer": "Mean delivery distance per customer.",
    "delivery_time_range": "Longest and shortest delivery duration and their difference.",
    "delivery_speed": "Kilometres per minute of each delivered trip.",
    "order_fulfilment_sla": "Per runner and week: share of orders picked up within 15 and delivered within 30 minutes.",
    "runner_leaderboard": "Per runner and week: trips, deliveries, success rate, mean speed and rank.",
    "runner_success_rate": "Share of each runner's trips that were delivered.",
    "top_topping_changes": "The most common extra and the most common exclusion.",
    "order_item_labels": "A readable label for every ordered pizza.",
    "ingredient_lists": "Alphabetical ingredient list of every ordered pizza, doubles marked.",
    "ingredient_usage": "Quantity of each topping used in delivered pizzas.",
    "delivery_revenue": "Revenue, revenue with extras, runner pay and profit of delivered orders.",
    "delivery_ratings": "One validated 1-5 rating per delivered order, with a quarantine.",
    "standard_ingredients": "Each ordered pizza's standard toppings.",
    "common_ingredients": "Toppings in the recipe of every ordered pizza.",
    "extend_menu": "The menu of ordered pizzas plus a new pizza with every topping.",
    "clean_runner_trips": "Typed delivery table: pickup time, kilometres, minutes, cancellation, delivered flag.",
    "clean_pizza_lines": "De-duplicated order lines with parsed exclusion and extra lists.",
    "delivery_order_report": "One row per delivered order: customer, runner, times, wait, speed, pizzas.",
    # subscriptions
    "customer_journeys": "Each subscriber's ordered path through the plans.",
    "churn_rate": "Customers, churned customers and churn percentage.",
    "monthly_trial_starts": "Trial starts per calendar month.",
    "plan_starts_after_year": "Plan starts dated after a given year, per plan.",
    "churn_after_trial": "Customers who churned straight after their trial.",
    "plans_after_trial": "Trial customers by the plan they moved to next.",
    "plan_mix_as_of": "Customers on each plan at a date, empty plans included.",
    "annual_upgrades": "Customers who moved to the annual plan in a given year.",
    "days_to_annual_stats": "Mean, minimum and maximum days from joining to the annual plan.",
    "days_to_annual_bands": "Days to the annual plan in 30-day bands.",
    "downgrades": "Customers who went from pro monthly straight to basic monthly in a year.",
    "subscriber_growth": "Monthly paying customers, recurring revenue, new payers, churns and growth.",
    "payment_schedule": "Payments table for a year, with upgrade credits and churn stops.",
    "customer_cohort_retention": "Share of each first-start month's customers still paying 1, 3 and 6 months later.",
    "current_plan_upsert": "Streaming merge of plan changes into a current-plan table per subscriber.",
    # ledger
    "region_node_stats": "Distinct nodes overall, and nodes and customers per region.",
    "reallocation_days": "Moves to a different node and mean days before a move.",
    "reallocation_percentiles": "Median, 80th and 95th percentile of days before a move, per region.",
    "approx_reallocation_percentiles": "Approximate percentiles of days before a move, per region.",
    "totals_by_txn_type": "Customer-days, transactions and amount per transaction type.",
    "average_deposits": "Mean deposit count and amount per depositing customer.",
    "monthly_active_customers": "Customers per month with several deposits and one purchase or withdrawal.",
    "monthly_closing_balances": "Month-end balance of every customer, idle months included.",
    "balance_growth_share": "Per month, share of customers whose balance grew by more than 5 percent.",
    "running_balance": "Balance after each transaction day, on every transaction.",
    "balance_stats": "Minimum, mean and maximum running balance per customer.",
    "data_allocation_by_month": "Monthly storage need under previous-month, 30-day-average and peak rules.",
    "monthly_interest": "Monthly simple and daily-compounded interest on positive balances.",
    "node_load_by_month": "Customers on each region's nodes at every month end.",
    "negative_balance_days": "Per customer and month: days with a balance and days ending negative.",
    "ingest_ledger_txns": "Validated, signed ledger by month, with a quarantine.",
    "ingest_node_stays": "Validated stays with open ends marked, with a quarantine.",
    # weekly
    "clean_weekly_sales_as_written": "Typed weekly sales with ISO weeks and whole-number averages.",
    "clean_weekly_sales": "Typed weekly sales with calendar fields and segment labels, with a quarantine.",
    "reporting_weekday": "Weekdays on which the week dates fall.",
    "missing_weeks": "Runs of week numbers 1-52 with no sales rows, per year.",
    "transactions_by_year": "Transactions per calendar year.",
    "sales_by_region_month": "Sales per region and month number.",
    "transactions_by_platform": "Transactions per platform.",
    "platform_share": "Each platform's share of each month number's sales.",
    "demographic_share": "Each demographic's share of each year's sales.",
    "top_retail_segment": "The best-selling known age band and demographic on one platform.",
    "average_transaction_size": "Sales per transaction by year and platform.",
    "before_after": "Sales 4 and 12 weeks before and after a baseline week.",
    "before_after_by_year": "The same comparison for every year, aligned on the week number.",
    "impact_by_dimension": "Twelve-week change after the baseline per dimension value, ranked.",
    # retail
    "basket_headline_metrics": "Units, gross, discount, net, transactions and products per transaction.",
    "revenue_quartiles": "Exact quartiles of net revenue per transaction.",
    "average_discount": "Mean discount amount per transaction.",
    "member_split": "Share of transactions by member flag.",
    "member_average_revenue": "Mean net revenue per transaction by member flag.",
    "top_products": "The three products with the highest gross revenue.",
    "segment_totals": "Quantity, net revenue and discount per segment.",
    "category_totals": "Quantity, net revenue and discount per category.",
    "segment_best_seller": "The best-selling product by quantity in each segment.",
    "category_best_seller": "The best-selling product by quantity in each category.",
    "product_share_of_segment": "Each product's share of its segment's net revenue.",
    "segment_share_of_category": "Each segment's share of its category's net revenue.",
    "category_share": "Each category's share of net revenue.",
    "product_penetration": "Share of transactions containing each product.",
    "top_product_triples": "The three-product set bought together in the most transactions.",
    "retail_monthly_report": "One month's report as a long table of labelled metrics.",
    "flatten_product_tree": "Product details flattened from the category-segment-style tree.",
    "ingest_basket_lines": "Validated, priced basket lines by date, with a quarantine.",
    "cart_recovery_list": "Products that known users left in a cart and have not bought since.",
    "visitor_reach_by_period": "Approximate distinct cookies per day, week and month from stored daily summaries.",
    "peak_delivery_load": "Per hour: deliveries and runners under way, and the most at one moment.",
    "node_balance_exposure": "Customers and balances on each region's nodes at every month end.",
    "stream_account_balances": "Streaming balance, transactions and latest date per customer.",
    "ingest_plan_periods": "Validated history of plans held, one dated period each, with a quarantine.",
    "weekly_sales_outliers": "Weeks whose sales lie over two standard deviations from the eight weeks before.",
    "basket_pair_affinity": "Support, confidence and lift of products bought together.",
    "sales_by_product_tree": "Units and net revenue of every product tree node with all below it.",
    "publish_daily_product_sales": "Daily sales per product as a versioned table.",
}


def list_jobs() -> dict[str, Callable]:
    """All library jobs by name (streaming jobs included)."""
    out: dict[str, Callable] = {}
    for domain in DOMAINS:
        module = importlib.import_module(f"casework.plans.{domain}.jobs")
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if not name.startswith("_") and fn.__module__ == module.__name__:
                out[name] = fn
    for name, (mod, attr) in STREAMING.items():
        out[name] = getattr(importlib.import_module(mod), attr)
    return out


def describe(name: str) -> str:
    if name in DESCRIPTIONS:
        return DESCRIPTIONS[name]
    if name.endswith("_as_written"):
        base = name[: -len("_as_written")]
        return f"Literal reading of {base}."
    return ""


def find_job(name: str) -> Callable | None:
    return list_jobs().get(name)
