"""Per-page, per-hour counts of views, cart adds and purchases from a live event feed.

Exact replays are dropped across batches by a streaming ``dropDuplicates`` on
the whole row, and late rows are kept, so the final table equals the batch
answer over all distinct events. Exactness for arbitrarily late copies needs
state for every distinct event; ``max_lateness`` bounds that state with an
event-time watermark (``dropDuplicatesWithinWatermark``) when a deployment can
accept a lateness limit.

The aggregate runs in update mode: each micro-batch emits only the (page, hour)
groups it changed, with their running totals, and appends them with the batch
id to a change log partitioned by day. The table is the latest row of every
group (highest batch id). Nothing is ever overwritten or removed; a replayed
batch appends the same rows under the same batch id, which the reader
collapses, so restarts neither lose nor repeat counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casework.functions.dates import hour_start_ntz
from casework.session import output_path, shared_dir, source_key
from casework.sources.tables import SCHEMAS

# Part of the output folder name: bump it whenever the streaming state schema
# changes, so a new definition never resumes an old checkpoint.
STATE_VERSION = 3

COLUMNS = ["page_id", "hour_start", "views", "cart_adds", "purchases"]
TABLE_SCHEMA = ("page_id int, hour_start timestamp_ntz, views bigint, cart_adds bigint, "
                "purchases bigint, batch_id bigint, day date")


def page_activity(events: DataFrame) -> DataFrame:
    """The aggregation itself; works on a batch or a streaming frame of distinct events."""
    return events.groupBy(
        "page_id", hour_start_ntz("event_time").alias("hour_start")
    ).agg(F.count_if(F.col("event_type") == 1).cast("bigint").alias("views"),
          F.count_if(F.col("event_type") == 2).cast("bigint").alias("cart_adds"),
          F.count_if(F.col("event_type") == 3).cast("bigint").alias("purchases")).where(
        (F.col("views") + F.col("cart_adds") + F.col("purchases")) > 0)


def start_page_activity(spark: SparkSession, source: str, table: str, checkpoint: str,
                        max_files_per_trigger: int | None = None,
                        max_lateness: str | None = None, available_now: bool = True):
    """Start the stream from ``source`` (a folder or glob of Parquet files).

    Returns the ``StreamingQuery``; with ``available_now`` it stops by itself
    once every file present at start has been processed.
    """
    reader = spark.readStream.schema(SCHEMAS["web_events"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Only views, cart adds and purchases are counted; others need no state.
    events = reader.parquet(source).where(F.col("event_type").isin(1, 2, 3))
    if max_lateness:
        distinct = events.withWatermark("event_time", max_lateness).dropDuplicatesWithinWatermark()
    else:
        distinct = events.dropDuplicates()
    result = page_activity(distinct)

    spark.createDataFrame([], TABLE_SCHEMA).write.mode("append").partitionBy("day").parquet(table)

    def append(batch: DataFrame, batch_id: int) -> None:
        # Cluster by day so each batch adds one file per touched day partition.
        (batch.select(*COLUMNS).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .withColumn("day", F.to_date("hour_start")).repartition("day")
         .write.mode("append").partitionBy("day").parquet(table))

    writer = (result.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def stream_page_activity(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the stream over the stored event files to completion; return the table."""
    base = out_dir or output_path(spark, f"stream_page_activity-v{STATE_VERSION}", source_key(data_dir))
    shared_dir(spark)
    source = f"{data_dir.rstrip('/')}/web_events.parque[t]"
    shared_dir(spark)
    query = start_page_activity(spark, source, f"{base}/table", f"{base}/checkpoint")
    query.awaitTermination()
    return read_page_activity(spark, f"{base}/table")


def read_page_activity(spark: SparkSession, table: str) -> DataFrame:
    """The current table: the latest logged row of every (page, hour) group."""
    log = spark.read.schema(TABLE_SCHEMA).parquet(table)
    counts = F.struct("views", "cart_adds", "purchases")
    latest = log.groupBy("page_id", "hour_start").agg(F.max_by(counts, "batch_id").alias("_c"))
    return latest.select("page_id", "hour_start", "_c.views", "_c.cart_adds", "_c.purchases")
