"""Ledger jobs: ``job(spark, data_dir)`` over ledger_txns and node_stays."""

from __future__ import annotations

from casework.plans.jobrun import publish
from casework.plans.ledger import analyses as A
from casework.sources.tables import read_table


def _txns(spark, data_dir):
    return read_table(spark, data_dir, "ledger_txns")


def _stays(spark, data_dir):
    return read_table(spark, data_dir, "node_stays")


def region_node_stats(spark, data_dir):
    return A.region_node_stats(_stays(spark, data_dir))


def reallocation_days(spark, data_dir):
    return A.reallocation_days(_stays(spark, data_dir))


def reallocation_percentiles(spark, data_dir):
    return A.reallocation_percentiles(_stays(spark, data_dir))


def approx_reallocation_percentiles(spark, data_dir):
    return A.approx_reallocation_percentiles(_stays(spark, data_dir))


def totals_by_txn_type(spark, data_dir):
    return A.totals_by_txn_type(_txns(spark, data_dir))


def average_deposits(spark, data_dir):
    return A.average_deposits(_txns(spark, data_dir))


def monthly_active_customers(spark, data_dir):
    return A.monthly_active_customers(_txns(spark, data_dir))


def balance_growth_share(spark, data_dir):
    return A.balance_growth_share(_txns(spark, data_dir))


def running_balance(spark, data_dir):
    return A.running_balance(_txns(spark, data_dir))


def balance_stats(spark, data_dir):
    return A.balance_stats(_txns(spark, data_dir))


def data_allocation_by_month(spark, data_dir):
    return A.data_allocation_by_month(_txns(spark, data_dir))


def monthly_interest(spark, data_dir):
    return A.monthly_interest(_txns(spark, data_dir))


def monthly_closing_balances(spark, data_dir, out_dir: str | None = None):
    """Publish the month-end balance table."""
    return publish(spark, "monthly_closing_balances", A.monthly_closing_balances(_txns(spark, data_dir)),
                   out_dir=out_dir, source=data_dir)


def ingest_ledger_txns(spark, data_dir, out_dir: str | None = None):
    """Validate transactions; publish the signed ledger partitioned by txn_month."""
    good, bad = A.validate_txns(_txns(spark, data_dir))
    return publish(spark, "ingest_ledger_txns", good, ["txn_month"], bad, out_dir=out_dir, source=data_dir)


def ingest_node_stays(spark, data_dir, out_dir: str | None = None):
    """Validate node stays, replace the open-end sentinel; publish the stay table."""
    good, bad = A.validate_stays(_stays(spark, data_dir))
    return publish(spark, "ingest_node_stays", good, quarantine=bad, out_dir=out_dir, source=data_dir)


def region_node_stats_as_written(spark, data_dir):
    return A.allocation_rows_per_region(_stays(spark, data_dir))


def average_deposits_as_written(spark, data_dir):
    return A.average_activity(_txns(spark, data_dir))


def monthly_closing_balances_as_written(spark, data_dir):
    return A.monthly_net_flow(_txns(spark, data_dir))


def negative_balance_days(spark, data_dir):
    return A.negative_balance_days(_txns(spark, data_dir))


def node_load_by_month(spark, data_dir):
    return A.node_load_by_month(_stays(spark, data_dir))


def node_balance_exposure(spark, data_dir):
    return A.node_exposure(_txns(spark, data_dir), _stays(spark, data_dir))
