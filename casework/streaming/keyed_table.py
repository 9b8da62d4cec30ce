"""Tables with one row a key that a stream keeps up to date.

Each micro-batch adds the new rows of the keys that it changed, with the batch's number,
to the table's changes. ``compact`` folds them into a new version of the table, which has
one row a key and is marked as current once it is complete (``plans.versions``). Between
two compactions ``latest_rows`` gives the table with the changes since.

A batch that is run again after a stop adds the same rows under the same number, so it
makes no difference whether the stop came before or after its first write. Nothing is
overwritten or deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from casework.plans.versions import current_version, open_table, publish_version
from casework.session import shared_dir


def _changes(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(StructType([*schema]).add("batch_id", LongType())).parquet(
        f"{path}/changes")


def latest_rows(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """The table as of the last batch written, one row a key."""
    version = current_version(spark, path)
    rows = _changes(spark, path, schema)
    if version is not None:
        table = spark.read.schema(schema).parquet(f"{path}/{version.folder}")
        rows = rows.where(F.col("batch_id") > version.up_to).unionByName(
            table.withColumn("batch_id", F.lit(version.up_to)))
    others = [c for c in schema.names if c != key]
    newest = rows.groupBy(key).agg(F.max_by(F.struct(*others), "batch_id").alias("_row"))
    return newest.select(*[F.col(c) if c == key else F.col(f"_row.{c}").alias(c)
                           for c in schema.names])


def compact(spark: SparkSession, path: str, schema: StructType, key: str) -> None:
    """Make the table as of the last batch the current version, unless it is already."""
    last = _changes(spark, path, schema).agg(F.max("batch_id")).first()[0]
    last = -1 if last is None else last
    version = current_version(spark, path)
    if version is None or version.up_to < last:
        publish_version(latest_rows(spark, path, schema, key), path, up_to=last)


def start_keyed_stream(rows: DataFrame, key: str, path: str, checkpoint: str,
                       available_now: bool = True, compact_every: int = 100) -> StreamingQuery:
    """Keep the table under ``path`` equal to the streaming aggregate ``rows``.

    With ``available_now`` the query ends once all input present at its start is read.
    """
    spark, schema = rows.sparkSession, rows.schema
    shared_dir(spark)
    open_table(spark, path)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append") \
            .partitionBy("batch_id").parquet(f"{path}/changes")
        if (batch_id + 1) % compact_every == 0:
            compact(spark, path, schema, key)

    # An empty addition makes the folder, so that it can be read before the first batch.
    write(spark.createDataFrame([], schema), 0)
    writer = rows.writeStream.outputMode("update").foreachBatch(write) \
        .option("checkpointLocation", checkpoint)
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return writer.trigger(**trigger).start()
