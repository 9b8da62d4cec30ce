"""Physical plans stay on built-in operators: no Python evaluation, no Cartesian product."""

import os
import re
from datetime import datetime

import pytest

from casework.catalog import find_job
from casework.plans.clickstream import analyses as clickstream
from casework.plans.reference import reference_sql

NAMES = sorted(n for n in reference_sql() if not n.startswith("ingest_"))
FORBIDDEN = ("CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
             "MapInPandas", "PythonUDF")


@pytest.mark.parametrize("name", NAMES)
def test_plan_has_no_python_or_cartesian_product(spark, data_root, name):
    df = find_job(name)(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in FORBIDDEN:
        assert bad not in plan, (name, bad)


def test_replays_are_dropped_after_the_shuffle(spark):
    """Tasks that read files must not gather all their events in memory."""
    at = datetime(2020, 1, 5, 10)
    events = spark.createDataFrame(
        [("v", "c", 1, 1, 1, at), ("v", "c", 1, 1, 1, at), ("v", "c", 1, 1, 2, at),
         ("w", "c", 1, 1, 1, at)],
        "visit_id string, cookie_id string, page_id int, event_type int, sequence_number int, "
        "event_time timestamp_ntz")
    pages = spark.createDataFrame([(1,)], "page_id int")
    for distinct in (clickstream.validate_events(events, pages)[0],
                     clickstream.distinct_events(events)):
        plan = distinct._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"Aggregate\(keys=[^)]*visit_id", plan[plan.index("Exchange"):])
        assert sorted((r.visit_id, r.sequence_number) for r in distinct.collect()) == [
            ("v", 1), ("v", 2), ("w", 1)]
