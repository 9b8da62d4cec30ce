"""A current-plan table per subscriber, merged from plan changes as they arrive.

Streaming state does the idempotency: ``dropDuplicates`` on
(customer_id, plan_id, start_date) ignores repeated rows and re-sent batches,
and a per-customer streaming aggregate keeps the latest plan, the first start
and the number of distinct changes. The rows of changed customers go into a
table with one row a customer (``streaming.keyed_table``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casework.plans.versions import read_current
from casework.session import output_path, source_key
from casework.sources.tables import SCHEMAS
from casework.streaming.keyed_table import compact, start_keyed_stream

# Part of the output folder name: bump it whenever the streaming state schema
# changes, so a new definition never resumes an old checkpoint.
STATE_VERSION = 3


def current_plans(changes: DataFrame) -> DataFrame:
    """Per customer: latest plan (ties to the highest plan id), first start, distinct changes."""
    d = changes.dropDuplicates(["customer_id", "plan_id", "start_date"])
    latest = F.max(F.struct("start_date", "plan_id"))
    return d.groupBy("customer_id").agg(
        latest.getField("plan_id").alias("current_plan_id"),
        latest.getField("start_date").alias("current_start"),
        F.min("start_date").alias("first_start"),
        F.count(F.lit(1)).cast("bigint").alias("changes"))


def start_plan_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                      max_files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(SCHEMAS["plan_changes"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return start_keyed_stream(current_plans(reader.parquet(source)), "customer_id", table,
                              checkpoint, available_now)


def compact_plans(spark: SparkSession, table: str) -> None:
    """Fold all changes so far into the stored table."""
    schema = current_plans(spark.createDataFrame([], SCHEMAS["plan_changes"])).schema
    compact(spark, table, schema, "customer_id")


def current_plan_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge every stored plan-change file into the table; return the table."""
    base = out_dir or output_path(spark, f"current_plan_upsert-v{STATE_VERSION}", source_key(data_dir))
    source = f"{data_dir.rstrip('/')}/plan_changes.parque[t]"
    start_plan_upsert(spark, source, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    compact_plans(spark, f"{base}/table")
    return read_current(spark, f"{base}/table")
