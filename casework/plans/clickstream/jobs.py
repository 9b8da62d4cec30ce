"""Clickstream jobs: ``job(spark, data_dir)`` over web_events, web_visitors,
site_pages and ad_campaigns."""

from __future__ import annotations

from casework.plans.clickstream import analyses as A
from casework.plans.jobrun import publish
from casework.sources.tables import read_table


def _t(spark, data_dir, *names):
    return [read_table(spark, data_dir, n) for n in names]


def user_cookie_stats(spark, data_dir):
    return A.user_cookie_stats(*_t(spark, data_dir, "web_visitors"))


def monthly_visits(spark, data_dir):
    return A.monthly_visits(*_t(spark, data_dir, "web_events"))


def events_by_type(spark, data_dir):
    return A.events_by_type(*_t(spark, data_dir, "web_events"))


def purchase_visit_rate(spark, data_dir):
    return A.purchase_visit_rate(*_t(spark, data_dir, "web_events"))


def checkout_dropoff(spark, data_dir):
    return A.checkout_dropoff(*_t(spark, data_dir, "web_events", "site_pages"))


def top_pages(spark, data_dir):
    return A.top_pages(*_t(spark, data_dir, "web_events", "site_pages"), k=3)


def category_engagement(spark, data_dir):
    return A.category_engagement(*_t(spark, data_dir, "web_events", "site_pages"))


def top_purchased_products(spark, data_dir):
    return A.top_purchased_products(*_t(spark, data_dir, "web_events", "site_pages"), k=3)


def product_funnel(spark, data_dir):
    return A.product_funnel(*_t(spark, data_dir, "web_events", "site_pages"))


def category_funnel(spark, data_dir):
    return A.category_funnel(*_t(spark, data_dir, "web_events", "site_pages"))


def funnel_leaders(spark, data_dir):
    return A.funnel_leaders(*_t(spark, data_dir, "web_events", "site_pages"))


def most_abandoned_product(spark, data_dir):
    return A.most_abandoned_product(*_t(spark, data_dir, "web_events", "site_pages"))


def best_view_to_purchase(spark, data_dir):
    return A.best_view_to_purchase(*_t(spark, data_dir, "web_events", "site_pages"))


def funnel_conversion_rates(spark, data_dir):
    return A.funnel_conversion_rates(*_t(spark, data_dir, "web_events", "site_pages"))


def product_campaigns(spark, data_dir):
    return A.product_campaigns(*_t(spark, data_dir, "web_events", "site_pages", "ad_campaigns"))


def approx_daily_cookies(spark, data_dir):
    return A.approx_daily_cookies(*_t(spark, data_dir, "web_events"))


def _visit_table(spark, data_dir):
    return A.visit_table(*_t(spark, data_dir, "web_events", "web_visitors", "site_pages",
                             "ad_campaigns"))


def campaign_visit_table(spark, data_dir, out_dir: str | None = None):
    """Publish the visit-level campaign table."""
    return publish(spark, "campaign_visit_table", _visit_table(spark, data_dir), out_dir=out_dir, source=data_dir)


def impression_comparison(spark, data_dir):
    return A.impression_comparison(_visit_table(spark, data_dir))


def campaign_uplift(spark, data_dir):
    return A.campaign_uplift(*_t(spark, data_dir, "web_events", "web_visitors"))


def campaign_scorecard(spark, data_dir):
    return A.campaign_scorecard(A.campaign_visits(*_t(spark, data_dir, "web_events",
                                                      "ad_campaigns")))


def ingest_web_events(spark, data_dir, out_dir: str | None = None):
    """Validate raw events, drop replays, publish clean events by event_date."""
    good, bad = A.validate_events(*_t(spark, data_dir, "web_events", "site_pages"))
    return publish(spark, "ingest_web_events", good, ["event_date"], bad, out_dir=out_dir, source=data_dir)


def monthly_visits_as_written(spark, data_dir):
    return A.monthly_visits_as_written(*_t(spark, data_dir, "web_events"))


def checkout_dropoff_as_written(spark, data_dir):
    return A.checkout_dropoff_as_written(*_t(spark, data_dir, "web_events"))


def top_pages_as_written(spark, data_dir):
    return A.top_pages_as_written(*_t(spark, data_dir, "web_events"), k=3)


def category_engagement_as_written(spark, data_dir):
    return A.category_engagement_as_written(*_t(spark, data_dir, "web_events", "site_pages"))


def funnel_leaders_as_written(spark, data_dir):
    return A.funnel_leaders_as_written(*_t(spark, data_dir, "web_events", "site_pages"))


def most_abandoned_product_as_written(spark, data_dir):
    return A.most_abandoned_product_as_written(*_t(spark, data_dir, "web_events", "site_pages"))


def best_view_to_purchase_as_written(spark, data_dir):
    return A.best_view_to_purchase_as_written(*_t(spark, data_dir, "web_events", "site_pages"))


def cart_recovery_list(spark, data_dir):
    return A.cart_recovery(*_t(spark, data_dir, "web_events", "web_visitors", "site_pages"))


def visitor_reach_by_period(spark, data_dir, out_dir: str | None = None):
    """Store one summary of the cookies per day; return days, weeks and months from them."""
    days = publish(spark, "daily_cookie_sketches",
                   A.daily_cookie_sketches(*_t(spark, data_dir, "web_events")),
                   out_dir=out_dir, source=data_dir)
    return A.reach_by_period(days)
