"""Neighbours from range-partitioned ranks equal window lag/lead, hot keys included."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from casework.operators.sequence import first_in_runs, tied_ranks, with_neighbours


def test_matches_window_functions_with_a_hot_key(spark):
    rows = [(None, d, d) for d in range(9)] + [(1, d, d % 3) for d in range(500)] + [(k, d, d) for k in range(2, 40) for d in range(5)]
    df = spark.createDataFrame(rows, "k int, d int, v int")
    got = with_neighbours(df, ["k"], ["d"], ["v"], prev=True, nxt=True).select(
        "k", "d", "prev_v", "next_v")
    w = Window.partitionBy("k").orderBy("d")
    want = df.select("k", "d", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_run_starts(spark):
    df = spark.createDataFrame([(1, 1, 5), (1, 2, 5), (1, 3, 6), (1, 4, 5), (2, 1, 7)],
                               "k int, d int, node int")
    starts = sorted((r.k, r.d) for r in first_in_runs(df, ["k"], ["d"], "node").collect())
    assert starts == [(1, 1), (1, 3), (1, 4), (2, 1)]


def test_tied_ranks_equal_a_window_without_one_over_the_key(spark):
    rows = [(1, i, i * i % 7 or None) for i in range(300)] + [(None, i, i // 2) for i in range(9)]
    df = spark.createDataFrame(rows, "k int, id int, score int")
    got = tied_ranks(df, ["k"], ["score"], ["id"], "r")
    want = df.withColumn("r", F.rank().over(Window.partitionBy("k").orderBy("score")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)
