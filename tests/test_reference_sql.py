"""Every analysis that ships reference SQL must agree with it on real tables.

Runs each job with Spark and its SQL with DuckDB over the same Parquet files,
at sf0.01 and on the small table copy with nulls and repeated rows, and
compares the rows (order-insensitive). Results must be non-empty so that two
empty frames cannot pass.
"""

import os

import pytest

from _support import assert_same, duckdb_rows
from casework.catalog import find_job
from casework.plans.reference import reference_sql

SQL = reference_sql()
DATASETS = ["sf0.01", "odd"]


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_root, name, dataset):
    data_dir = os.path.join(data_root, dataset)
    job = find_job(name)
    assert job is not None, name
    df = job(spark, data_dir)
    expected = duckdb_rows(data_dir, SQL[name])
    assert len(expected) > 0
    assert_same(df, expected)
