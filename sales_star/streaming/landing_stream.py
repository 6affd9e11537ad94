"""Landing deliveries as a stream: load files as they arrive, keep totals current.

The source is a folder that receives landed files as rows (path, full text,
arrival time) in Parquet files; Structured Streaming picks up new files in
arrival order.  Each micro-batch is handled with ``foreachBatch``:

* the batch's files go through the same landing load as batch deliveries
  (a file is judged alone, so batch boundaries do not change any verdict);
* a batch replayed after a restart from the checkpoint adds nothing: every file
  counts exactly once.

Running totals (per store and day, per month) are kept as versions: the
version of batch ``k`` is the newest earlier version plus the batch's totals,
written to ``v=<k>``.  A replayed batch recomputes the same version from the
same predecessor.  A late sale simply adds to the total of its own day or
month, whatever its delay, since totals are keyed by the sale's date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import parse_sale_date
from ..session import list_dirs, path_exists
from ..sinks import wide_table as W
from ..sources import landing as L

LANDING_SCHEMA = "path string, body string, landed_at timestamp"


def landing_source(spark: SparkSession, source_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Streaming DataFrame of landed files appearing in ``source_dir``."""
    return (
        spark.readStream.schema(LANDING_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
    )


def _run(stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    query = (
        stream.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def ingest(spark: SparkSession, source_dir: str, layout: DataFrame, table: str, checkpoint_dir: str) -> None:
    """Append every landed file that arrived since the last run to the wide table at ``table``.

    Each micro-batch is one load of the table, with its own range of new ids and its
    report of files.  A batch that a restart repeats finds its files loaded.  Texts that
    arrive together in one large file are first dealt to all task slots.
    """
    spec = L.Layout(layout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        files = batch.repartition(spark.sparkContext.defaultParallelism, "path").persist()
        W.append_landing(spark, table, files, spec)
        files.unpersist()

    _run(landing_source(spark, source_dir), handle, checkpoint_dir)


# ------------------------------------------------------------ running totals


def _latest_version(spark: SparkSession, state_dir: str, before: int | None = None) -> int | None:
    versions = [
        int(d[2:])
        for d in list_dirs(spark, state_dir)
        if d.startswith("v=") and path_exists(spark, f"{state_dir}/{d}/_SUCCESS")
    ]
    if before is not None:
        versions = [v for v in versions if v < before]
    return max(versions) if versions else None


def keep_totals(
    spark: SparkSession,
    source_dir: str,
    layout: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    keys: Callable[[], list],
    measures: Callable[[], list],
    merge: Callable[[], list],
) -> None:
    """Maintain totals by ``keys`` over the loaded rows of a landing stream.

    ``measures`` aggregates a batch's rows; ``merge`` re-aggregates the union
    of the previous version and the batch totals by the same keys.
    """
    spec = L.Layout(layout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = L.loaded_rows(batch, spec)
        delta = rows.groupBy(*keys()).agg(*measures())
        prev_v = _latest_version(spark, state_dir, before=batch_id)
        if prev_v is not None:
            delta = spark.read.parquet(f"{state_dir}/v={prev_v}").unionByName(delta)
        names = [c for c in delta.columns]
        key_names = names[: len(keys())]
        delta.groupBy(*key_names).agg(*merge()).write.mode("overwrite").parquet(f"{state_dir}/v={batch_id}")

    _run(landing_source(spark, source_dir), handle, checkpoint_dir)


def current_totals(spark: SparkSession, state_dir: str) -> DataFrame | None:
    v = _latest_version(spark, state_dir)
    return None if v is None else spark.read.parquet(f"{state_dir}/v={v}")


def keep_store_daily_revenue(
    spark: SparkSession, source_dir: str, layout: DataFrame, state_dir: str, checkpoint_dir: str
) -> None:
    """Revenue and sales per (store name, store city, sale day), kept current."""
    keep_totals(
        spark,
        source_dir,
        layout,
        state_dir,
        checkpoint_dir,
        keys=lambda: ["store_name", "store_city", parse_sale_date("sale_date").alias("sale_day")],
        measures=lambda: [
            F.sum("sale_total_price").cast("decimal(22,2)").alias("revenue"),
            F.count(F.lit(1)).alias("num_sales"),
        ],
        merge=lambda: [
            F.sum("revenue").cast("decimal(22,2)").alias("revenue"),
            F.sum("num_sales").cast("bigint").alias("num_sales"),
        ],
    )


def keep_monthly_totals(
    spark: SparkSession, source_dir: str, layout: DataFrame, state_dir: str, checkpoint_dir: str
) -> None:
    """Revenue, orders and units per (year, month) of the sale date, kept current."""

    def d():
        return parse_sale_date("sale_date")

    keep_totals(
        spark,
        source_dir,
        layout,
        state_dir,
        checkpoint_dir,
        keys=lambda: [
            F.coalesce(F.year(d()), F.lit(0)).alias("year"),
            F.coalesce(F.month(d()), F.lit(0)).alias("month"),
        ],
        measures=lambda: [
            F.sum("sale_total_price").cast("decimal(22,2)").alias("total_revenue"),
            F.count(F.lit(1)).alias("num_orders"),
            F.sum("sale_quantity").cast("bigint").alias("total_items_sold"),
        ],
        merge=lambda: [
            F.sum("total_revenue").cast("decimal(22,2)").alias("total_revenue"),
            F.sum("num_orders").cast("bigint").alias("num_orders"),
            F.sum("total_items_sold").cast("bigint").alias("total_items_sold"),
        ],
    )


def monthly_report(totals: DataFrame) -> DataFrame:
    """Monthly totals with the report's null defaults."""
    return totals.select(
        "year",
        "month",
        F.coalesce("total_revenue", F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        "num_orders",
        F.coalesce("total_items_sold", F.lit(0)).cast("bigint").alias("total_items_sold"),
    )
