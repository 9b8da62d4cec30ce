"""Column expressions: dirty-text parsing, exact rounding and calendar helpers."""

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casework.functions import (
    clean_label, first_decimal, first_whole_number, id_list, is_missing_text, parse_short_dmy,
    round_ratio, week_block,
)


def _one(spark, expr, value, ddl="s string"):
    return spark.createDataFrame([(value,)], ddl).select(expr.alias("x")).collect()[0].x


def test_missing_text_spellings(spark):
    for v in [None, "", "  ", "null", " NULL ", "Null"]:
        assert _one(spark, is_missing_text("s"), v) is True
    assert _one(spark, is_missing_text("s"), "Customer Cancellation") is False
    assert _one(spark, clean_label("s"), "  Restaurant Cancellation ") == "Restaurant Cancellation"


def test_numbers_with_units(spark):
    assert _one(spark, first_decimal("s"), "23.4km") == Decimal("23.40")
    assert _one(spark, first_decimal("s"), "23.4 km") == Decimal("23.40")
    assert _one(spark, first_decimal("s"), "13") == Decimal("13.00")
    assert _one(spark, first_decimal("s"), "null") is None
    assert _one(spark, first_whole_number("s"), "40minutes") == 40
    assert _one(spark, first_whole_number("s"), "120 mins") == 120
    assert _one(spark, first_whole_number("s"), "minutes") is None


def test_id_lists(spark):
    assert _one(spark, id_list("s"), "2, 6") == [2, 6]
    assert _one(spark, id_list("s"), "4,1, 4") == [4, 1, 4]
    assert _one(spark, id_list("s"), "null") == []
    assert _one(spark, id_list("s"), None) == []
    assert _one(spark, id_list("s"), "") == []
    assert _one(spark, id_list("s"), "x, 3, 2.5") == [3]


def test_short_dates(spark):
    assert _one(spark, parse_short_dmy("s"), "9/3/20") == dt.date(2020, 3, 9)
    assert _one(spark, parse_short_dmy("s"), "23/7/18") == dt.date(2018, 7, 23)
    assert _one(spark, parse_short_dmy("s"), "31/2/20") is None
    assert _one(spark, parse_short_dmy("s"), "2020-03-09") is None


def test_week_blocks(spark):
    for day, week in [("2020-01-01", 1), ("2020-01-07", 1), ("2020-01-08", 2), ("2020-06-15", 24)]:
        assert _one(spark, week_block(F.to_date("s")), day) == week


@settings(max_examples=30, deadline=None)
@given(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6).filter(lambda d: d != 0),
       st.integers(0, 3))
def test_round_ratio_is_exact_half_away_from_zero(spark, n, d, scale):
    got = spark.createDataFrame([(n, d)], "n bigint, d bigint").select(
        round_ratio("n", "d", scale, 100).alias("x")).collect()[0].x
    q = Decimal(n * 100) / Decimal(d)
    exact = (abs(Decimal(n * 100)) / abs(Decimal(d))).quantize(Decimal(1).scaleb(-scale),
                                                               rounding=ROUND_HALF_UP)
    if q < 0:
        exact = -exact
    assert got == exact


def test_round_ratio_zero_divisor_is_null(spark):
    assert spark.createDataFrame([(3, 0)], "n int, d int").select(
        round_ratio("n", "d", 2, 100).alias("x")).collect()[0].x is None


def test_datetime_text_parses_without_time_zone(spark):
    from casework.functions.dates import hour_start_ntz, monday_of, parse_datetime_ntz
    assert _one(spark, parse_datetime_ntz("s"), "2020-03-08 02:30:00") == dt.datetime(2020, 3, 8, 2, 30)
    assert _one(spark, parse_datetime_ntz("s"), "2020-02-30 10:00:00") is None
    assert _one(spark, parse_datetime_ntz("s"), "null") is None
    ts = F.to_timestamp_ntz(F.col("s"))
    assert _one(spark, hour_start_ntz(ts), "2020-01-01 10:59:59") == dt.datetime(2020, 1, 1, 10)
    assert _one(spark, monday_of(ts), "2020-01-05 10:00:00") == dt.date(2019, 12, 30)
    assert _one(spark, monday_of(ts), "2020-01-06 00:00:00") == dt.date(2020, 1, 6)
