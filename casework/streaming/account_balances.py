"""Every customer's balance, kept up to date from a stream of bank transactions.

Every row counts, however late it comes and even if an equal one was seen, because two
equal transactions can both be real. So the stream has no watermark and drops no copies;
its state is one row a customer. The table has one row a customer as well
(``streaming.keyed_table``), and a restart neither loses nor repeats a transaction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casework.plans.ledger.analyses import signed_amount
from casework.plans.versions import read_current
from casework.session import output_path, source_key
from casework.sources.tables import SCHEMAS
from casework.streaming.keyed_table import compact, start_keyed_stream

# Part of the output folder name: bump it whenever the streaming state schema
# changes, so a new definition never resumes an old checkpoint.
STATE_VERSION = 1


def account_balances(txns: DataFrame) -> DataFrame:
    """Balance, number of transactions and latest date per customer."""
    return txns.groupBy("customer_id").agg(
        F.sum(signed_amount(F.col("txn_type"), F.col("txn_amount"))).alias("balance"),
        F.count(F.lit(1)).alias("transactions"), F.max("txn_date").alias("last_txn_date"))


def start_account_balances(spark: SparkSession, source: str, table: str, checkpoint: str,
                           max_files_per_trigger: int | None = None,
                           available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(SCHEMAS["ledger_txns"])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return start_keyed_stream(account_balances(reader.parquet(source)), "customer_id", table,
                              checkpoint, available_now)


def compact_balances(spark: SparkSession, table: str) -> None:
    """Fold all changes so far into the stored table."""
    schema = account_balances(spark.createDataFrame([], SCHEMAS["ledger_txns"])).schema
    compact(spark, table, schema, "customer_id")


def stream_account_balances(spark: SparkSession, data_dir: str,
                            out_dir: str | None = None) -> DataFrame:
    """Run the stream over the stored transactions to their end; return the table."""
    base = out_dir or output_path(spark, f"stream_account_balances-v{STATE_VERSION}",
                                  source_key(data_dir))
    source = f"{data_dir.rstrip('/')}/ledger_txns.parque[t]"
    start_account_balances(spark, source, f"{base}/table", f"{base}/checkpoint").awaitTermination()
    compact_balances(spark, f"{base}/table")
    return read_current(spark, f"{base}/table")
