"""Declared schemas of the raw input tables and a reader that enforces them.

Every reader takes the folder that holds ``<name>.parquet`` as an argument;
nothing here knows where data lives. Reading with a declared schema means a
column of the wrong type fails the scan rather than silently changing the
meaning of a query, and lets the scan skip schema inference. Filters and column
selections applied later are pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # Clickstream
    "web_events": "visit_id string, cookie_id string, page_id int, event_type int, "
                  "sequence_number int, event_time timestamp_ntz",
    "web_visitors": "user_id bigint, cookie_id string, start_date timestamp_ntz",
    "site_pages": "page_id int, page_name string, product_category string, product_id int",
    "ad_campaigns": "campaign_id int, products string, campaign_name string, "
                    "start_date timestamp_ntz, end_date timestamp_ntz",
    # Retail baskets
    "basket_lines": "prod_id string, qty int, price decimal(12,2), discount int, member boolean, "
                    "txn_id string, start_txn_time timestamp_ntz",
    "product_tree": "id bigint, parent_id bigint, level_text string, level_name string, "
                    "product_id string, price decimal(12,2)",
    # Bank ledger
    "ledger_txns": "customer_id bigint, txn_date date, txn_type string, txn_amount int",
    "node_stays": "customer_id bigint, region_id int, node_id int, start_date date, end_date date",
    # Subscriptions
    "plan_changes": "customer_id bigint, plan_id int, start_date date",
    # Weekly sales
    "mart_weekly": "week_date string, region string, platform string, segment string, "
                   "customer_type string, transactions int, sales bigint",
    # Food delivery
    "pizza_lines": "order_id bigint, customer_id bigint, pizza_id int, exclusions string, "
                   "extras string, order_time timestamp_ntz",
    "runner_trips": "order_id bigint, runner_id bigint, pickup_time string, distance string, "
                    "duration string, cancellation string",
    "runners": "runner_id bigint, registration_date date",
    "ratings": "order_id bigint, rating int, rating_time timestamp_ntz",
    # Shared order tables (restaurant sales are read from these)
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, "
                "c_mktsegment string",
    "part": "p_partkey bigint, p_name string, p_brand string, p_type string, p_size int, "
            "p_retailprice double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
              "o_orderdate timestamp_ntz, o_orderpriority string",
    "lineitem": "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, "
                "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
                "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]
