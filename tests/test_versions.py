"""Published versions: readers see complete ones only."""

import pytest
from pyspark.sql import functions as F

from casework.plans.versions import open_table, publish_version, read_current


def test_a_failed_run_leaves_the_old_version(spark, tmp_path):
    path = str(tmp_path / "table")
    open_table(spark, path)
    with pytest.raises(ValueError, match="no version"):
        read_current(spark, path)
    publish_version(spark.range(3), path)
    broken = spark.range(100).repartition(4).select(
        F.when(F.col("id") == 77, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        publish_version(broken, path)
    assert read_current(spark, path).count() == 3
    open_before = read_current(spark, path)
    publish_version(spark.range(5), path)
    assert read_current(spark, path).count() == 5
    # Who has the old version open can go on reading it.
    assert open_before.count() == 3
