"""Subscription jobs: ``job(spark, data_dir)`` over plan_changes."""

from __future__ import annotations

from casework.plans.jobrun import publish
from casework.plans.subscriptions import analyses as A
from casework.sources.tables import read_table


def _subs(spark, data_dir):
    return read_table(spark, data_dir, "plan_changes")


def customer_journeys(spark, data_dir):
    return A.customer_journeys(_subs(spark, data_dir))


def churn_rate(spark, data_dir):
    return A.churn_rate(_subs(spark, data_dir))


def monthly_trial_starts(spark, data_dir):
    return A.monthly_trial_starts(_subs(spark, data_dir))


def plan_starts_after_year(spark, data_dir, year: int = 2020):
    return A.plan_starts_after_year(_subs(spark, data_dir), year)


def churn_after_trial(spark, data_dir):
    return A.churn_after_trial(_subs(spark, data_dir))


def plans_after_trial(spark, data_dir):
    return A.plans_after_trial(_subs(spark, data_dir))


def plan_mix_as_of(spark, data_dir, as_of: str = "2020-12-31"):
    return A.plan_mix_as_of(_subs(spark, data_dir), as_of)


def annual_upgrades(spark, data_dir, year: int = 2020):
    return A.annual_upgrades(_subs(spark, data_dir), year)


def days_to_annual_stats(spark, data_dir):
    return A.days_to_annual_stats(_subs(spark, data_dir))


def days_to_annual_bands(spark, data_dir):
    return A.days_to_annual_bands(_subs(spark, data_dir), 30)


def downgrades(spark, data_dir, year: int = 2020):
    return A.downgrades(_subs(spark, data_dir), year)


def subscriber_growth(spark, data_dir):
    return A.subscriber_growth(_subs(spark, data_dir))


def payment_schedule(spark, data_dir, year: int = 2020, out_dir: str | None = None):
    """Publish the payments table for ``year``."""
    return publish(spark, f"payment_schedule/{year}", A.payment_schedule(_subs(spark, data_dir), year),
                   out_dir=out_dir, source=data_dir)


def monthly_trial_starts_as_written(spark, data_dir):
    return A.monthly_plan_starts(_subs(spark, data_dir))


def churn_rate_as_written(spark, data_dir):
    return A.churn_rows_share(_subs(spark, data_dir))


def plans_after_trial_as_written(spark, data_dir):
    return A.trial_customers_who_paid(_subs(spark, data_dir))


def downgrades_as_written(spark, data_dir):
    return A.basic_after_pro(_subs(spark, data_dir))


def customer_cohort_retention(spark, data_dir):
    return A.cohort_retention(_subs(spark, data_dir))


def ingest_plan_periods(spark, data_dir, out_dir: str | None = None):
    """Validate plan changes; publish the history of plans held, with a quarantine."""
    good, bad = A.validate_changes(_subs(spark, data_dir))
    return publish(spark, "ingest_plan_periods", A.plan_periods(good), quarantine=bad,
                   out_dir=out_dir, source=data_dir)
