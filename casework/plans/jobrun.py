"""Helpers for jobs that publish tables."""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from casework.session import output_path, source_key
from casework.sources.sinks import write_table


def new_run_id() -> str:
    """A unique, time-ordered folder suffix for one run of a job."""
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def publish(spark: SparkSession, job: str, table: DataFrame,
            partition_by: Sequence[str] = (), quarantine: DataFrame | None = None,
            out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Write ``table`` (and its quarantine) into a new run folder of the job.

    Each run writes ``<base>/run-<id>/table`` (and ``.../quarantine``) and
    never replaces or removes existing files, so a rerun on the same input
    yields a table with the same rows beside the earlier one. Without
    ``out_dir`` the base is under the shared folder, keyed by job and by the
    input location ``source``. Returns the written table read back, columns in
    the order of ``table``.
    """
    base = out_dir or output_path(spark, job, *([source_key(source)] if source else []))
    run = f"{base}/run-{new_run_id()}"
    write_table(table, f"{run}/table", partition_by)
    if quarantine is not None:
        write_table(quarantine, f"{run}/quarantine")
    return spark.read.parquet(f"{run}/table").select(*table.columns)
