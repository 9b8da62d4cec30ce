"""Weekly sales jobs: ``job(spark, data_dir)`` over mart_weekly."""

from __future__ import annotations

from casework.plans.jobrun import publish
from casework.plans.weekly import analyses as A
from casework.sources.tables import read_table


def _clean(spark, data_dir):
    return A.clean_rows(read_table(spark, data_dir, "mart_weekly"))


def clean_weekly_sales(spark, data_dir, out_dir: str | None = None):
    """Publish the clean weekly table and quarantine unparseable week dates."""
    clean, bad = A.clean_weekly_sales(read_table(spark, data_dir, "mart_weekly"))
    return publish(spark, "clean_weekly_sales", clean, quarantine=bad, out_dir=out_dir, source=data_dir)


def reporting_weekday(spark, data_dir):
    return A.reporting_weekday(_clean(spark, data_dir))


def missing_weeks(spark, data_dir):
    return A.missing_weeks(_clean(spark, data_dir))


def transactions_by_year(spark, data_dir):
    return A.transactions_by_year(_clean(spark, data_dir))


def sales_by_region_month(spark, data_dir):
    return A.sales_by_region_month(_clean(spark, data_dir))


def transactions_by_platform(spark, data_dir):
    return A.transactions_by_platform(_clean(spark, data_dir))


def platform_share(spark, data_dir):
    return A.platform_share(_clean(spark, data_dir))


def demographic_share(spark, data_dir):
    return A.demographic_share(_clean(spark, data_dir))


def top_retail_segment(spark, data_dir, platform: str = "Store"):
    return A.top_retail_segment(_clean(spark, data_dir), platform)


def average_transaction_size(spark, data_dir):
    return A.average_transaction_size(_clean(spark, data_dir))


def before_after(spark, data_dir, baseline: str = "2020-06-15"):
    return A.before_after(_clean(spark, data_dir), baseline)


def before_after_by_year(spark, data_dir, baseline: str = "2020-06-15"):
    return A.before_after_by_year(_clean(spark, data_dir), baseline)


def impact_by_dimension(spark, data_dir, baseline: str = "2020-06-15"):
    return A.impact_by_dimension(_clean(spark, data_dir), baseline)


def average_transaction_size_as_written(spark, data_dir):
    return A.average_yearly_sales_by_platform(_clean(spark, data_dir))


def clean_weekly_sales_as_written(spark, data_dir):
    """The clean weekly feed with ISO weeks and whole-number average transactions."""
    return A.clean_weekly_sales_as_written(read_table(spark, data_dir, "mart_weekly"))


def weekly_sales_outliers(spark, data_dir):
    return A.sales_outliers(_clean(spark, data_dir))
