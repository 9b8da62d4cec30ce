"""Distributed exact percentiles agree with numpy's linear interpolation."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from casework.operators.quantiles import exact_percentiles

FRACTIONS = [0.0, 0.25, 0.5, 0.8, 0.95, 1.0]


@settings(max_examples=12, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(-50, 50)), min_size=1, max_size=80))
def test_matches_numpy(spark, rows):
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: (r.n, r.p) for r in exact_percentiles(df, "v", FRACTIONS, ["g"], 4).collect()}
    for g in {g for g, _ in rows}:
        vals = np.array([v for gg, v in rows if gg == g], dtype=float)
        n, p = got[g]
        assert n == len(vals)
        assert np.allclose(p, np.percentile(vals, [f * 100 for f in FRACTIONS]))


def test_one_hot_group_and_nulls(spark):
    # A group holding most rows, spread over many partitions, plus NULL values ignored.
    rows = [(1, i) for i in range(1000)] + [(2, 5), (2, None)]
    df = spark.createDataFrame(rows, "g int, v int")
    got = {r.g: r.p for r in exact_percentiles(df, "v", [0.5, 0.95], ["g"], 8).collect()}
    assert got[1] == [499.5, np.percentile(np.arange(1000), 95)]
    assert got[2] == [5.0, 5.0]


def test_without_keys(spark):
    df = spark.createDataFrame([(float(x),) for x in [3, 1, 4, 1, 5, 9, 2, 6]], "v double")
    r = exact_percentiles(df, "v", [0.25, 0.5, 0.75]).collect()[0]
    assert np.allclose(r.p, np.percentile([3, 1, 4, 1, 5, 9, 2, 6], [25, 50, 75]))


def test_without_exchange_reuse_and_with_a_null_group(spark):
    df = spark.range(120_000).selectExpr("if(id % 3 = 0, null, id % 3) as g", "id as v")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        got = {r.g: r.p for r in exact_percentiles(df, "v", [0.5], ["g"], 8).collect()}
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert got == {g: [float(np.median(np.arange(g or 0, 120_000, 3)))] for g in (None, 1, 2)}
