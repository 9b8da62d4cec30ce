"""Retail jobs: ``job(spark, data_dir)`` reads basket_lines and product_tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from casework.plans.jobrun import publish
from casework.plans.retail import analyses as A
from casework.plans.versions import publish_version, read_current
from casework.session import output_path, source_key
from casework.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "basket_lines")


def _tree(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_tree")


def basket_headline_metrics(spark, data_dir):
    return A.headline_metrics(_lines(spark, data_dir))


def revenue_quartiles(spark, data_dir):
    return A.revenue_quartiles(_lines(spark, data_dir))


def average_discount(spark, data_dir):
    return A.average_discount(_lines(spark, data_dir))


def member_split(spark, data_dir):
    return A.member_split(_lines(spark, data_dir))


def member_average_revenue(spark, data_dir):
    return A.member_average_revenue(_lines(spark, data_dir))


def top_products(spark, data_dir):
    return A.top_products(_lines(spark, data_dir), _tree(spark, data_dir), 3)


def segment_totals(spark, data_dir):
    return A.level_totals(_lines(spark, data_dir), _tree(spark, data_dir), "segment")


def category_totals(spark, data_dir):
    return A.level_totals(_lines(spark, data_dir), _tree(spark, data_dir), "category")


def segment_best_seller(spark, data_dir):
    return A.level_best_seller(_lines(spark, data_dir), _tree(spark, data_dir), "segment")


def category_best_seller(spark, data_dir):
    return A.level_best_seller(_lines(spark, data_dir), _tree(spark, data_dir), "category")


def product_share_of_segment(spark, data_dir):
    return A.product_share_of_segment(_lines(spark, data_dir), _tree(spark, data_dir))


def segment_share_of_category(spark, data_dir):
    return A.segment_share_of_category(_lines(spark, data_dir), _tree(spark, data_dir))


def category_share(spark, data_dir):
    return A.category_share(_lines(spark, data_dir), _tree(spark, data_dir))


def product_penetration(spark, data_dir):
    return A.product_penetration(_lines(spark, data_dir))


def top_product_triples(spark, data_dir):
    return A.top_product_triples(_lines(spark, data_dir))


def flatten_product_tree(spark, data_dir, out_dir: str | None = None):
    """Publish the product details table."""
    return publish(spark, "flatten_product_tree", A.flatten_product_tree(_tree(spark, data_dir)),
                   out_dir=out_dir, source=data_dir)


def retail_monthly_report(spark, data_dir, month: str = "2021-01", out_dir: str | None = None):
    """Publish one month's report table."""
    report = A.monthly_report(_lines(spark, data_dir), _tree(spark, data_dir), month)
    return publish(spark, f"retail_monthly_report/{month}", report, out_dir=out_dir, source=data_dir)


def ingest_basket_lines(spark, data_dir, out_dir: str | None = None):
    """Validate raw lines against the product tree; publish priced lines by txn_date."""
    good, bad = A.validate_lines(_lines(spark, data_dir), _tree(spark, data_dir))
    return publish(spark, "ingest_basket_lines", good, ["txn_date"], bad, out_dir=out_dir, source=data_dir)


def average_discount_as_written(spark, data_dir):
    return A.average_discount_percent(_lines(spark, data_dir))


def member_split_as_written(spark, data_dir):
    return A.member_line_split(_lines(spark, data_dir))


def basket_pair_affinity(spark, data_dir):
    return A.pair_affinity(_lines(spark, data_dir))


def sales_by_product_tree(spark, data_dir):
    return A.tree_sales(_lines(spark, data_dir), _tree(spark, data_dir))


def publish_daily_product_sales(spark, data_dir, out_dir: str | None = None):
    """Publish daily sales per product as a new version; return what readers then get."""
    good, _ = A.validate_lines(_lines(spark, data_dir), _tree(spark, data_dir))
    table = A.daily_product_sales(good)
    base = out_dir or output_path(spark, "daily_product_sales", source_key(data_dir))
    publish_version(table, base)
    return read_current(spark, base).select(*table.columns)
