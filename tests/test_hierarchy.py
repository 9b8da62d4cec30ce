"""Hierarchies of any depth, and ones that never end."""

import pytest
from pyspark.sql import functions as F

from casework.operators.hierarchy import ancestors, nearest_ancestors


def _ancestors(nodes):
    return nearest_ancestors(nodes, F.col("level") == "Style", "id", "parent_id", "level", "name",
                             ["Category"])


def test_an_ancestor_seventy_levels_up_is_found(spark):
    rows = [(0, None, "Category", "top")] + [(i, i - 1, "Step", f"n{i}") for i in range(1, 70)]
    rows.append((70, 69, "Style", "leaf"))
    nodes = spark.createDataFrame(rows, "id long, parent_id long, level string, name string")
    assert [tuple(r) for r in _ancestors(nodes).collect()] == [(70, 0, "top")]


def test_a_cycle_is_an_error(spark):
    nodes = spark.createDataFrame([(1, 2, "Style", "a"), (2, 3, "Step", "b"), (3, 2, "Step", "c")],
                                  "id long, parent_id long, level string, name string")
    with pytest.raises(ValueError, match="cycle"):
        _ancestors(nodes)


def test_all_ancestors_of_a_deep_tree(spark, monkeypatch):
    rows = [(i, i - 1 if i else None) for i in range(70)] + [(100, 69), (101, 999), (102, None)]
    nodes = spark.createDataFrame(rows, "id long, parent_id long")
    stored = []
    checkpoint = type(nodes).checkpoint
    monkeypatch.setattr(type(nodes), "checkpoint", lambda df: stored.append(1) or checkpoint(df))
    found = sorted(map(tuple, ancestors(nodes, "id", "parent_id").collect()))
    assert found == sorted([(i, j) for i in range(70) for j in range(i + 1)]
                           + [(100, j) for j in range(70)] + [(100, 100), (101, 101), (102, 102)])
    # Two tables are stored a step, and one before the first: seven steps for 70 levels.
    assert len(stored) == 2 * 7 + 1


def test_nodes_in_a_circle_are_ancestors_of_each_other_once(spark):
    nodes = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (4, 1)], "id long, parent_id long")
    found = sorted(map(tuple, ancestors(nodes, "id", "parent_id").collect()))
    assert found == sorted([(i, j) for i in (1, 2, 3) for j in (1, 2, 3)]
                           + [(4, j) for j in (1, 2, 3, 4)])
