"""End-to-end jobs: star build, report build, landing loads and incremental merges.

Every job writes through folders it is given (``root`` arguments), never a
machine-local temporary folder, so it can run on a cluster whose executors
come and go.  Jobs that must tolerate being stopped write each unit of work
to its own folder (a run, a load partition, a version) and record it as done
only afterwards; a restart redoes an unrecorded unit by overwriting exactly
its own folder, so nothing is counted twice and nothing is lost.
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_sale_date
from ..schema import CUSTOMER_PERSONAL, DIMENSIONS, STAR_TABLES
from ..session import list_dirs, list_files, move, write_once
from ..sinks import wide_table as W
from ..sinks.tables import (
    commit_run,
    delete_folder,
    new_run_id,
    older_folders,
    read_committed,
    remove_superseded,
    table_version_path,
    write_report,
    write_report_jdbc,
    write_table,
)
from ..sources import landing as L
from . import keys as K
from . import reports as R
from . import star as S

log = logging.getLogger(__name__)

# ------------------------------------------------------------- star build


def build_star_tables(
    spark: SparkSession, wide: DataFrame, root: str, run_id: str | None = None, tables: list[str] | None = None
) -> tuple[str, dict[str, int]]:
    """Write the star tables of one run under ``root`` (uncommitted).

    Returns the run id and the rows written per table.  Dimensions are
    written first; the fact then looks its store and supplier ids up in the
    *written* dimensions, so fact and dimensions always come from the same
    dimension data.  ``tables`` limits the run to some tables (a partial run,
    as a stopped job leaves behind).  The fact has one row per source row, so
    its observed count is also the source row count the job reports.
    """
    run_id = run_id or new_run_id()
    wanted = tables or STAR_TABLES
    builders = {
        "dim_customer": S.dim_customer,
        "dim_seller": S.dim_seller,
        "dim_product": S.dim_product,
        "dim_store": S.dim_store,
        "dim_supplier": S.dim_supplier,
    }
    todo = [name for name in builders if name in wanted]

    def write_dimension(name: str) -> int:
        return write_table(builders[name](wide), table_version_path(root, name, run_id))

    # The dimensions are independent jobs; submitted together they share the
    # task slots instead of queueing behind each other.
    with ThreadPoolExecutor(max_workers=max(len(todo), 1)) as pool:
        counts: dict[str, int] = dict(zip(todo, pool.map(write_dimension, todo)))
    if "fact_sales" in wanted:
        store = spark.read.parquet(table_version_path(root, "dim_store", run_id))
        supplier = spark.read.parquet(table_version_path(root, "dim_supplier", run_id))
        counts["fact_sales"] = write_table(
            S.fact_sales(wide, store, supplier), table_version_path(root, "fact_sales", run_id)
        )
        log.info("star build %s: %s source rows read", run_id, counts["fact_sales"])
    return run_id, counts


def star_build(spark: SparkSession, wide: DataFrame, root: str) -> DataFrame:
    """Build and commit the six star tables from ``wide``; one row per table with its rows."""
    run_id, counts = build_star_tables(spark, wide, root)
    return commit_run(spark, root, run_id, counts)


def read_star(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star tables of the newest committed star build under ``root``."""
    return read_committed(spark, root, STAR_TABLES)


# ------------------------------------------------------------ report build


def report_build(spark: SparkSession, star_root: str, report_root: str, ranked: bool = False) -> DataFrame:
    """Read the committed star, build all 18 reports, fill and write them, commit.

    The five mart aggregates are persisted once and shared by their three
    reports each, so the fact is read five times instead of eighteen.  The
    marts are written concurrently, one Spark job stream per mart: a report
    is small, so one at a time would leave most task slots idle.  Inside a
    mart the reports go one after another, so the first fills the shared
    aggregate's cache and the other two read it.

    With ``ranked``, each report also carries ``display_rank`` (1, 2, ... in
    its display order) and its files hold the rows in that order, so a
    reader can show it as intended without knowing the report's sort keys.
    """
    star = read_star(spark, star_root)
    reports, shared = R.build_reports(star)
    run_id = new_run_id()

    def write_mart(names: list[str]) -> dict[str, int]:
        written = {}
        for name in names:
            df = R.with_display_rank(reports[name], name) if ranked else reports[name]
            written[name] = write_report(df, table_version_path(report_root, name, run_id))
        return written

    marts: dict = {}
    for name, (fn, _) in R.REPORTS.items():
        marts.setdefault(fn, []).append(name)
    counts: dict[str, int] = {}
    try:
        with ThreadPoolExecutor(max_workers=len(marts)) as pool:
            for written in pool.map(write_mart, marts.values()):
                counts.update(written)
    finally:
        for df in shared:
            df.unpersist()
    counts = {name: counts[name] for name in R.REPORTS}
    out = commit_run(spark, report_root, run_id, counts)
    return out.select(F.col("table_name").alias("report_name"), "rows")


def seller_report_build(spark: SparkSession, star: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the sellers report, replacing any earlier one, and return it as stored."""
    name, run_id = "report_sellers", new_run_id()
    rows = write_report(R.sellers(R.seller_sales(star)), table_version_path(root, name, run_id))
    commit_run(spark, root, run_id, {name: rows})
    return read_committed(spark, root, [name])[name]


def report_build_jdbc(
    spark: SparkSession,
    star_root: str,
    url: str,
    properties: dict,
    create_table_options: str | None = None,
    ranked: bool = False,
) -> list[str]:
    """Build all 18 reports from the committed star and replace them in a relational store.

    Each report becomes the table of its own name.  As in ``report_build``
    the mart aggregates are shared and the marts are written concurrently.
    A relational store swaps each table on its own, so readers may briefly
    see reports of two runs; ``report_build`` is the all-or-nothing path.
    Returns the names of the tables written.
    """
    reports, shared = R.build_reports(read_star(spark, star_root))

    def write_mart(names: list[str]) -> list[str]:
        for name in names:
            df = R.with_display_rank(reports[name], name) if ranked else reports[name]
            write_report_jdbc(df, url, name, properties, create_table_options)
        return names

    marts: dict = {}
    for name, (fn, _) in R.REPORTS.items():
        marts.setdefault(fn, []).append(name)
    try:
        with ThreadPoolExecutor(max_workers=len(marts)) as pool:
            list(pool.map(write_mart, marts.values()))
    finally:
        for df in shared:
            df.unpersist()
    return list(R.REPORTS)


def display_order_summary(spark: SparkSession, report_root: str) -> DataFrame:
    """Per committed report: its rows, rank span, distinct ranks and order breaks.

    A report stored in display order has ranks 1..rows, all distinct, and no
    neighbouring ranks out of order.  Each figure is a distributed aggregate
    or join over the stored report, never a sort in one task.
    """
    written = read_committed(spark, report_root, list(R.REPORTS))
    parts = []
    for name, df in written.items():
        ranks = df.agg(
            F.lit(name).alias("report_name"),
            F.count(F.lit(1)).alias("rows"),
            F.min("display_rank").alias("first_rank"),
            F.max("display_rank").alias("last_rank"),
            F.count_distinct("display_rank").alias("distinct_ranks"),
        )
        breaks = R.display_order_breaks(df, name).agg(
            F.lit(name).alias("report_name"), F.count(F.lit(1)).alias("order_breaks")
        )
        parts.append(ranks.join(breaks, "report_name"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ------------------------------------------------- partitioned fact write


def write_fact_by_month(fact: DataFrame, path: str) -> None:
    """Write the fact into ``path`` split by sale year and month, replacing the folder.

    Rows are range partitioned by (year, month, sale_id) first, so each task
    writes one or two month folders and a busy month is spread over several
    tasks instead of one.  Rows without a date land in the null partition.
    """
    out = fact.withColumn("year", F.year("sale_date")).withColumn("month", F.month("sale_date"))
    (
        out.repartitionByRange("year", "month", "sale_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("year", "month")
        .parquet(path)
    )


def fact_month_counts(spark: SparkSession, path: str) -> DataFrame:
    """Rows per (year, month) partition of a fact folder written by ``write_fact_by_month``."""
    back = spark.read.parquet(path)
    return back.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("rows")
    )


# ----------------------------------------------------------- landing loads


def load_landing(spark: SparkSession, path: str, files: DataFrame, layout: DataFrame) -> list[str]:
    """Load every not-yet-loaded landing file into the wide table at ``path``.

    Safe to stop at any point and to run again.  Returns the folders of the files
    loaded now, in the order of their new ids.
    """
    load = W.append_landing(spark, path, files, layout)
    if load is None:
        return []
    return sorted(r.folder for r in W.file_reports(spark, path).where(F.col("load") == load).select("folder").distinct().collect())


def rows_per_file(spark: SparkSession, path: str, files: DataFrame) -> DataFrame:
    """Rows the wide table holds from each landing folder and file number 1-10."""
    folders = L.with_file_parts(files.select("path")).select("folder").distinct()
    numbers = spark.createDataFrame([(n,) for n in L.FILE_NUMBERS], "file_number int")
    held = (
        W.read_with_lineage(spark, path)
        .where(F.col("source_folder").isNotNull())
        .groupBy(F.col("source_folder").alias("folder"), F.col("source_file_number").alias("file_number"))
        .agg(F.count(F.lit(1)).alias("rows_in_table"))
    )
    return (
        folders.crossJoin(F.broadcast(numbers))
        .join(held, ["folder", "file_number"], "left")
        .select("folder", "file_number", F.coalesce("rows_in_table", F.lit(0)).cast("bigint").alias("rows_in_table"))
    )


def repair_duplicates(spark: SparkSession, path: str, star_root: str, report_root: str) -> int:
    """Take repeated sales out of the wide table at ``path``, then rebuild star and reports from it.

    The table is replaced whole or not at all.  Star and reports are rebuilt even if
    nothing was removed, since an earlier repair may have been stopped before that.
    Returns the number of rows removed.
    """
    removed = W.remove_duplicates(spark, path)
    star_build(spark, W.read(spark, path), star_root)
    report_build(spark, star_root, report_root)
    return removed


def recall_files(spark: SparkSession, path: str, files: DataFrame, star_root: str, report_root: str) -> int:
    """Take the rows of recalled landing files out of the wide table at ``path``, then rebuild star and reports.

    Safe to stop at any point and to repeat, as ``repair_duplicates`` is.  Returns the
    number of rows removed.
    """
    removed = W.recall(spark, path, files)
    star_build(spark, W.read(spark, path), star_root)
    report_build(spark, star_root, report_root)
    return removed


def recover_keys(spark: SparkSession, path: str, star_root: str, report_root: str) -> int:
    """Fill the missing keys of sales in the wide table at ``path`` where other sales agree on them, then rebuild star and reports.

    Values filled once never help to fill others, however often this runs.  Returns the
    number of cells filled; ``sinks.wide_table.filled_cells`` lists them.
    """
    record = W.loads(spark, path)
    filled = W.fill(spark, path, K.missing_keys(W.read(spark, path), W.filled_cells(spark, path)), record)
    star_build(spark, W.read(spark, path), star_root)
    report_build(spark, star_root, report_root)
    return filled


def conformed_build(spark: SparkSession, wide: DataFrame, star_root: str, report_root: str) -> DataFrame:
    """Build star and reports with one id per real store and supplier, however sales spell its key.

    Returns each store and supplier with the number of spellings merged, its sales and revenue.
    """
    known = {name: K.spellings(wide, name).checkpoint(eager=True) for name in ("store", "supplier")}
    star_build(spark, K.conformed(wide, known), star_root)
    report_build(spark, star_root, report_root)
    return K.conformed_sales(read_star(spark, star_root), known)


def expired_customers(wide: DataFrame, months: int = 24) -> DataFrame:
    """``sale_customer_id`` of customers whose last sale lies more than ``months`` before the latest sale of all."""
    last = wide.groupBy("sale_customer_id").agg(F.max(parse_sale_date("sale_date")).alias("last"))
    limit = last.agg(F.add_months(F.max("last"), -months).alias("limit"))
    return last.where("sale_customer_id is not null").join(F.broadcast(limit), F.col("last") < F.col("limit")).select("sale_customer_id")


def erase_expired_customers(spark: SparkSession, path: str, star_root: str, report_root: str, months: int = 24) -> list[str]:
    """Erase personal data of customers who stopped buying from the wide table at ``path``, star and reports.

    Sales, customer ids and countries stay, so no figure changes.  Older versions and
    runs that still hold the data are deleted if this process wrote them.  Returns the
    folders of all others, for their owner to delete: until then they hold erased data.
    """
    W.erase(spark, path, expired_customers(W.read(spark, path), months).checkpoint(eager=True), CUSTOMER_PERSONAL)
    star_build(spark, W.read(spark, path), star_root)
    report_build(spark, star_root, report_root)
    for root in (star_root, report_root):
        remove_superseded(spark, root)
    return W.remove_older(spark, path) + older_folders(spark, star_root, STAR_TABLES) + older_folders(spark, report_root, list(R.REPORTS))


# -------------------------------------------------------- incremental star


def _new_members(existing: DataFrame, new_rows: DataFrame, name: str) -> DataFrame:
    """New keys of one dimension (null-safe on the key), with the load that brings them first."""
    spec = DIMENSIONS[name]
    candidates = S.dimension(new_rows, name, keep=("load",))
    keys = [spec["id"]] if len(spec["wide_key"]) == 1 else spec["wide_key"]
    same = reduce(lambda a, b: a & b, [candidates[k].eqNullSafe(existing[k]) for k in keys])
    return candidates.join(existing, same, "left_anti")


def merge_loads(spark: SparkSession, star_root: str, new_rows: DataFrame) -> None:
    """Merge newly loaded wide rows (ids above all old ones) into a star kept at ``star_root``, load by load.

    Column ``load`` names each row's load.  Dimension keys already present keep their
    row and surrogate id; a new key comes with the load of its smallest id, takes that
    row's attributes and, for store and supplier, that id as surrogate.

    What each load adds is worked out for all loads together, so their number costs no
    jobs.  Then they are merged one at a time, in the order of their ids, by moving
    finished files: first the load's dimension rows, last its sales as one fact partition.
    A stop leaves whole loads and at most some unused dimension rows.  A load whose
    sales are there is merged already, and merging it again changes nothing.
    """
    merged = [unquote(d.removeprefix("load=")) for d in list_dirs(spark, f"{star_root}/fact_sales") if d.startswith("load=")]
    waiting = new_rows.where(~F.col("load").isin(merged))
    order = [r.load for r in waiting.groupBy("load").agg(F.min("id").alias("first")).orderBy("first").collect()]
    if not order:
        return
    staged = f"{star_root}/_staged-{new_run_id()}"

    def stage_dimension(name: str) -> DataFrame:
        table = DIMENSIONS[name]["table"]
        existing = spark.read.parquet(f"{star_root}/{table}")
        added = _new_members(existing, waiting, name)
        added.repartition("load").write.partitionBy("load").parquet(f"{staged}/{table}")
        new = spark.read.schema(existing.schema).parquet(f"{staged}/{table}")
        return existing.unionByName(new.select(*existing.columns))

    with ThreadPoolExecutor(max_workers=len(DIMENSIONS)) as pool:
        known = dict(zip(DIMENSIONS, pool.map(stage_dimension, DIMENSIONS)))
    fact = S.fact_sales(waiting, known["store"], known["supplier"], keep=("load",))
    fact.repartitionByRange("load", "sale_id").write.partitionBy("load").parquet(f"{staged}/fact_sales")

    parts = {t: {unquote(d.removeprefix("load=")): d for d in list_dirs(spark, f"{staged}/{t}")} for t in STAR_TABLES}
    for n, load in enumerate(order):
        for table in (DIMENSIONS[name]["table"] for name in DIMENSIONS):
            if load in parts[table]:
                added = f"{staged}/{table}/{parts[table][load]}"
                for file in list_files(spark, added):  # a task names its files alike in all loads
                    move(spark, f"{added}/{file}", f"{star_root}/{table}/load-{n}-{file}")
        folder = parts["fact_sales"][load]
        move(spark, f"{staged}/fact_sales/{folder}", f"{star_root}/fact_sales/{folder}")
    delete_folder(spark, staged)


def merge_into_star(spark: SparkSession, star_root: str, new_rows: DataFrame, load_key: str) -> None:
    """Merge the wide rows of one load into a star kept at ``star_root`` (see ``merge_loads``)."""
    merge_loads(spark, star_root, new_rows.withColumn("load", F.lit(load_key)))


def start_incremental_star(spark: SparkSession, wide: DataFrame, star_root: str) -> None:
    """Build the first star at ``star_root`` (plain folders, fact partitioned by load)."""
    for name, df in S.build_star(wide).items():
        if name == "fact_sales":
            continue
        write_table(df, f"{star_root}/{name}")
    store = spark.read.parquet(f"{star_root}/dim_store")
    supplier = spark.read.parquet(f"{star_root}/dim_supplier")
    S.fact_sales(wide, store, supplier).withColumn("load", F.lit("base")).write.mode("overwrite").partitionBy(
        "load"
    ).parquet(f"{star_root}/fact_sales")


def incremental_star_counts(spark: SparkSession, star_root: str) -> DataFrame:
    parts = [
        spark.read.parquet(f"{star_root}/{t}").agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("rows"))
        for t in STAR_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------ monthly upsert


def monthly_totals(wide_rows: DataFrame, *keys: str) -> DataFrame:
    """Revenue, orders and units per ``keys`` and (year, month) of wide rows, null dates as 0/0."""
    d = parse_sale_date("sale_date")
    return wide_rows.groupBy(
        *keys, F.coalesce(F.year(d), F.lit(0)).alias("year"), F.coalesce(F.month(d), F.lit(0)).alias("month")
    ).agg(
        F.sum("sale_total_price").alias("total_revenue"),
        F.count(F.lit(1)).alias("num_orders"),
        F.sum("sale_quantity").alias("total_items_sold"),
    )


def merge_monthly(report: DataFrame, delta: DataFrame) -> DataFrame:
    """Add ``delta`` totals into ``report`` by (year, month); new months are inserted."""
    both = report.unionByName(delta)
    return both.groupBy("year", "month").agg(
        F.coalesce(F.sum("total_revenue"), F.lit(0)).cast("decimal(22,2)").alias("total_revenue"),
        F.sum("num_orders").cast("bigint").alias("num_orders"),
        F.coalesce(F.sum("total_items_sold"), F.lit(0)).cast("bigint").alias("total_items_sold"),
    )


def monthly_revisions(wide: DataFrame, files: DataFrame, layout: DataFrame) -> DataFrame:
    """How each delivery folder changes the monthly revenue that was reported before it.

    Folders count in the order of their last file's arrival, then by name.  One row per
    folder and month it has sales in; ``revenue_before`` is null for a month that the
    report did not have yet.  Only monthly sums meet in a window, never sales.
    """
    revenue = F.coalesce("total_revenue", F.lit(0)).cast("decimal(22,2)").alias("revenue")
    arrived = L.with_file_parts(files.select("path", "landed_at")).groupBy("folder").agg(F.max("landed_at").alias("arrived"))
    added = monthly_totals(L.loaded_rows(files, layout), "folder").join(arrived, "folder").select("folder", "arrived", "year", "month", "num_orders", revenue)
    first = monthly_totals(wide).select(F.lit(None).cast("string").alias("folder"), F.lit(None).cast("timestamp").alias("arrived"), "year", "month", "num_orders", revenue)
    earlier = Window.partitionBy("year", "month").orderBy(F.col("arrived").asc_nulls_first(), F.col("folder").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = F.sum("revenue").over(earlier).cast("decimal(22,2)")
    return (
        first.unionByName(added)
        .withColumn("revenue_before", before)
        .where(F.col("folder").isNotNull())
        .select(
            "folder",
            "year",
            "month",
            F.col("num_orders").alias("sales_added"),
            "revenue_before",
            (F.coalesce("revenue_before", F.lit(0)) + F.col("revenue")).cast("decimal(22,2)").alias("revenue_after"),
        )
    )


def _latest_version(spark: SparkSession, root: str) -> int:
    return max(int(name.removesuffix(".json")) for name in list_files(spark, f"{root}/versions") if name.endswith(".json"))


def _write_version(spark: SparkSession, root: str, version: int, report: DataFrame, merged: DataFrame) -> None:
    """Write a report version and its list of merged files; a file written last makes both current in one step."""
    rows = write_table(report, f"{root}/report/version={version}")
    files = write_table(merged, f"{root}/merged/version={version}")
    write_once(spark, f"{root}/versions/{version}.json", json.dumps({"months": rows, "files": files}))


def upsert_monthly_report(spark: SparkSession, root: str, files: DataFrame, layout: DataFrame) -> bool:
    """Merge the landing files that are not merged yet into the monthly report kept at ``root``.

    A merge stopped at any point leaves the version before it current, and is done
    again as a whole.  A file recorded as merged is skipped, so merging it twice counts
    it once, and a file that arrives late is merged whatever its folder.
    """
    current = _latest_version(spark, root)
    merged = spark.read.schema("path string").parquet(f"{root}/merged/version={current}")
    pending = L.with_file_parts(files).where(F.col("file_number").isNotNull()).select(*files.columns)
    pending = pending.join(merged, "path", "left_anti").checkpoint(eager=True)
    if pending.isEmpty():
        return False
    report = spark.read.parquet(f"{root}/report/version={current}")
    totals = merge_monthly(report, monthly_totals(L.loaded_rows(pending, layout)))
    _write_version(spark, root, current + 1, totals, merged.union(pending.select("path")))
    return True


def start_monthly_report(spark: SparkSession, root: str, wide: DataFrame) -> None:
    """Version 0 of the monthly report, from the whole wide table."""
    totals = monthly_totals(wide)
    _write_version(spark, root, 0, merge_monthly(totals.limit(0), totals), spark.createDataFrame([], "path string"))


def current_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/report/version={_latest_version(spark, root)}")


# ------------------------------------------------------------ reference SQL


def _counts_sql(label: str, names_and_sql: list[tuple[str, str]]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{name}' AS {label}, count(*) AS rows FROM ({sql.strip()})" for name, sql in names_and_sql
    )


# Row count of each star table built from mock_data, as DuckDB SQL.
STAR_TABLE_COUNTS_SQL = _counts_sql(
    "table_name",
    [
        ("dim_customer", S.DIM_CUSTOMER_SQL),
        ("dim_seller", S.DIM_SELLER_SQL),
        ("dim_product", S.DIM_PRODUCT_SQL),
        ("dim_store", S.DIM_STORE_SQL),
        ("dim_supplier", S.DIM_SUPPLIER_SQL),
        ("fact_sales", S.FACT_SALES_SQL),
    ],
)

# Row count of each of the eighteen reports, as DuckDB SQL.
REPORT_COUNTS_SQL = _counts_sql(
    "report_name", [(name, getattr(R, name.upper() + "_SQL")) for name in R.REPORTS]
)

# Fact rows per (year, month) of the sale date, null date as its own group, as DuckDB SQL.
FACT_MONTH_COUNTS_SQL = S.STAR_CTES_SQL + """
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, count(*) AS rows
FROM fact_sales GROUP BY ALL
"""

# Per report, what a stored display order must show: ranks 1..rows, all
# distinct, no neighbours out of order; as DuckDB SQL over the report counts.
DISPLAY_ORDER_SUMMARY_SQL = f"""
SELECT report_name, rows,
       CASE WHEN rows > 0 THEN CAST(1 AS BIGINT) END AS first_rank,
       CASE WHEN rows > 0 THEN CAST(rows AS BIGINT) END AS last_rank,
       rows AS distinct_ranks, CAST(0 AS BIGINT) AS order_breaks
FROM ({REPORT_COUNTS_SQL})
"""
