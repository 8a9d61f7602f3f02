"""Order lines as a stream: running daily counts and redelivery removal.

Both jobs keep their progress in a checkpoint folder, so a stopped job
resumes where it left off.  Daily counts carry no watermark on purpose:
lines that arrive late, even in a later month partition, must still add
to their own order day, so the state keeps one counter per (day, code).
The deduplication state keeps one entry per (order_id, line_no); on a
cluster use the RocksDB state store provider for state of that size.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import orders as O
from panelcast.schemas import INTEGRATED_ORDERS_ITEM
from panelcast.session import new_work_dir
from panelcast.sources.files import path_exists
from panelcast.sources.tables import Tables, table_path
from panelcast.sources.tenants import TenantList, tenant_lists

COUNTS_SCHEMA = "order_date date, sku string, count bigint"


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file rather than a folder."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def order_line_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream new Parquet files of the order-line table (a folder, possibly month-partitioned, or one file)."""
    reader = spark.readStream.schema(INTEGRATED_ORDERS_ITEM)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, source):
        # A single-file table: a one-file glob keeps the file source from
        # treating the file itself as the base folder of its partitions.
        source = source[:-1] + "[" + source[-1] + "]"
    return reader.parquet(source)


def daily_counts_stream(
    lines: DataFrame,
    customers: TenantList,
    stores: TenantList,
    first_month: str = O.DEFAULT_FIRST_MONTH,
    first_day: dt.date = O.DEFAULT_FIRST_DAY,
) -> DataFrame:
    return O.daily_order_counts(O.scan_order_lines(lines, customers, stores, first_month), first_day)


def run_daily_counts(counts: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Drain the available input into ``out_dir``, recording each micro-batch's updated totals.

    A batch writes its rows to a fresh attempt folder and then records the
    attempt in a small commit table.  A batch replayed after a restart
    carries the same totals (its offsets and the aggregation state come from
    the checkpoint), so whichever committed attempt is read, nothing counts twice.
    """
    spark = counts.sparkSession

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        folder = f"{out_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}"
        batch.write.mode("errorifexists").parquet(folder)
        spark.createDataFrame([(batch_id, folder)], "batch_id long, path string").write.mode("append").parquet(
            f"{out_dir}/_commits"
        )

    q = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_daily_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current totals: counts only grow, so the largest total written per key is the latest."""
    if not path_exists(spark, f"{out_dir}/_commits"):
        return spark.createDataFrame([], COUNTS_SCHEMA)
    committed = (
        spark.read.schema("batch_id long, path string")
        .parquet(f"{out_dir}/_commits")
        .groupBy(F.col("batch_id").alias("batch"))
        .agg(F.substring_index(F.min("path"), "attempt=", -1).alias("attempt"))
    )
    written = spark.read.schema(f"{COUNTS_SCHEMA}, batch bigint, attempt string").parquet(out_dir)
    updates = written.join(committed, ["batch", "attempt"], "left_semi")
    return updates.groupBy("order_date", "sku").agg(F.max("count").alias("count"))


def stream_daily_order_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """Daily order-line counts maintained by a stream over the order-line table."""
    out_dir = out_dir or new_work_dir(spark, "stream-counts")
    c, s = tenant_lists(Tables(spark, data_dir).selection)
    lines = order_line_stream(spark, source or table_path(data_dir, "integrated_orders_item"))
    run_daily_counts(daily_counts_stream(lines, c, s), f"{out_dir}/counts", f"{out_dir}/checkpoint")
    return read_daily_counts(spark, f"{out_dir}/counts")


def run_dedup(lines: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Append first-seen order lines to a Parquet table; the file sink commits each batch exactly once."""
    q = (
        O.dedup_order_lines(lines)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_dir)
    )
    q.awaitTermination()


def stream_order_lines_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None, source: str | None = None) -> DataFrame:
    """One row per (order_id, line_no) of the order-line stream, written to a table."""
    out_dir = out_dir or new_work_dir(spark, "stream-dedup")
    lines = order_line_stream(spark, source or table_path(data_dir, "integrated_orders_item"))
    run_dedup(lines, f"{out_dir}/lines", f"{out_dir}/checkpoint")
    return spark.read.schema(INTEGRATED_ORDERS_ITEM).parquet(f"{out_dir}/lines")
