"""Tables of which readers always see the latest complete version.

Every version is written into a folder of its own. Only when all of it is there does one
row in the table's list of versions name it; that row is a single small file, which
appears at once or not at all. A run that fails or still goes on has no such row, so
readers keep the version before. Nothing is overwritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from casework.plans.jobrun import new_run_id
from casework.sources.sinks import write_table

_LIST_SCHEMA = "version long, folder string, up_to long"


def _add(spark: SparkSession, path: str, rows: list[tuple]) -> None:
    spark.createDataFrame(rows, _LIST_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{path}/versions")


def open_table(spark: SparkSession, path: str) -> None:
    """Make the list of versions, so that it can be read before there is a version."""
    _add(spark, path, [])


def current_version(spark: SparkSession, path: str) -> Row | None:
    """version, folder and up_to of the latest complete version; None without one."""
    return spark.read.schema(_LIST_SCHEMA).parquet(f"{path}/versions").orderBy(
        F.desc("version"), F.desc("folder")).first()


def publish_version(table: DataFrame, path: str, partition_by: Sequence[str] = (),
                    up_to: int | None = None) -> None:
    """Write ``table`` as the new current version under ``path``.

    ``up_to`` can state how far the input was read, for the next run to go on from there.
    """
    spark = table.sparkSession
    open_table(spark, path)
    folder = f"version-{new_run_id()}"
    write_table(table, f"{path}/{folder}", partition_by)
    last = current_version(spark, path)
    _add(spark, path, [((last.version if last else 0) + 1, folder, up_to)])


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version."""
    version = current_version(spark, path)
    if version is None:
        raise ValueError(f"no version of {path} has been completed")
    return spark.read.parquet(f"{path}/{version.folder}")
