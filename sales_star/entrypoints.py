"""Named queries: each takes a session and the folder holding the input tables
(``mock_data``, ``landing_files``, ``wide_columns``) and returns a DataFrame.

These are the callable surface for schedulers and notebooks; each one reads
its tables and delegates to the plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import analytics as A
from .plans import baskets as B
from .plans import quality as Q
from .plans import reports as R
from .plans import star as S
from .sources.tables import read_layout, read_wide


def _star(spark: SparkSession, folder: str, lookups: tuple[str, ...] = ("store", "supplier")) -> dict[str, DataFrame]:
    return S.build_star(read_wide(spark, folder), lookups)


# ---------------------------------------------------------------- star


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_customer(read_wide(spark, folder))


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_seller(read_wide(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_product(read_wide(spark, folder))


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_store(read_wide(spark, folder))


def dim_store_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every attribute set each store was sold under, with its first and last sale id."""
    return S.store_history(read_wide(spark, folder))


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    return S.dim_supplier(read_wide(spark, folder))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    return _star(spark, folder)["fact_sales"]


# ---------------------------------------------------------------- reports


def _report(name: str):
    def run(spark: SparkSession, folder: str) -> DataFrame:
        return R.report(_star(spark, folder, R.lookups_for(name)), name)

    run.__name__ = name
    run.__doc__ = f"The {name} report over the star built from the folder's wide table."
    return run


report_products_top10 = _report("report_products_top10")
report_products_revenue_by_category = _report("report_products_revenue_by_category")
report_products_avg_rating = _report("report_products_avg_rating")
report_customers_top10 = _report("report_customers_top10")
report_customers_by_country = _report("report_customers_by_country")
report_customers_avg_check = _report("report_customers_avg_check")
report_time_monthly = _report("report_time_monthly")
report_time_quarterly = _report("report_time_quarterly")
report_time_avg_order = _report("report_time_avg_order")
report_stores_top5 = _report("report_stores_top5")
report_stores_by_location = _report("report_stores_by_location")
report_stores_avg_check = _report("report_stores_avg_check")
report_suppliers_top5 = _report("report_suppliers_top5")
report_suppliers_avg_price = _report("report_suppliers_avg_price")
report_suppliers_by_country = _report("report_suppliers_by_country")
report_quality_rating = _report("report_quality_rating")
report_quality_rating_vs_sales = _report("report_quality_rating_vs_sales")
report_quality_most_reviews = _report("report_quality_most_reviews")


# ---------------------------------------------------------------- quality


def raw_count(spark: SparkSession, folder: str) -> DataFrame:
    return Q.raw_count(read_wide(spark, folder))


def parse_sale_date(spark: SparkSession, folder: str) -> DataFrame:
    return Q.sale_dates(read_wide(spark, folder))


def sale_date_rejects(spark: SparkSession, folder: str) -> DataFrame:
    return Q.sale_date_rejects(read_wide(spark, folder))


def fact_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    return Q.fact_null_keys(_star(spark, folder)["fact_sales"])


def fact_key_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return Q.fact_key_integrity(read_wide(spark, folder))


def dim_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return Q.dim_key_conflicts(read_wide(spark, folder))


def duplicate_sale_rows(spark: SparkSession, folder: str) -> DataFrame:
    return Q.duplicate_sale_rows(read_wide(spark, folder))


def wide_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.wide_null_profile(read_wide(spark, folder))


def wide_limit_violations(spark: SparkSession, folder: str) -> DataFrame:
    return Q.wide_limit_violations(read_wide(spark, folder), read_layout(spark, folder))


# ---------------------------------------------------------------- analytics


def store_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return A.store_monthly_revenue(_star(spark, folder, ("store",)))


def category_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return A.category_monthly_revenue(_star(spark, folder, ()))


def monthly_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    return A.monthly_distinct_counts(_star(spark, folder, ("store",)))


def approx_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_customers_by_month(_star(spark, folder, ()))


def approx_sale_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_sale_amount_quantiles(_star(spark, folder, ()))


def heavy_products(spark: SparkSession, folder: str) -> DataFrame:
    return A.heavy_products(_star(spark, folder, ()))


def stores_top5_per_country(spark: SparkSession, folder: str) -> DataFrame:
    return A.stores_top5_per_country(_star(spark, folder, ("store",)))


def customer_purchase_span(spark: SparkSession, folder: str) -> DataFrame:
    return A.customer_purchase_span(_star(spark, folder, ()))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers of each first-purchase month who buy again in later months, and their revenue."""
    return A.cohort_retention(_star(spark, folder, ()))


def bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """The five other products that most customers of each product also bought."""
    return B.bought_together(_star(spark, folder, ()))


def rating_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return A.rating_sales_correlation(_star(spark, folder, ()))


def rating_best_worst(spark: SparkSession, folder: str) -> DataFrame:
    return A.rating_best_worst(_star(spark, folder, ()))


def quarter_change(spark: SparkSession, folder: str) -> DataFrame:
    return A.quarter_change(_star(spark, folder, ()))


def filled_product_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The product dimension with report defaults (empty text, zero) for nulls."""
    from .functions.fill import fill_defaults

    return fill_defaults(S.dim_product(read_wide(spark, folder)))


# ---------------------------------------------------------------- landing


def _landing(spark: SparkSession, folder: str):
    from .sources.tables import read_landing

    return read_landing(spark, folder), read_layout(spark, folder)


def _appended(spark: SparkSession, folder: str) -> str:
    """A wide table with the folder's sales and all its landing files loaded; returns its path."""
    from .session import fresh_dir
    from .sinks import wide_table as W

    path = fresh_dir(spark, "wide")
    W.create(spark, path, read_wide(spark, folder))
    W.append_landing(spark, path, *_landing(spark, folder))
    return path


def landing_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The rows that a load of all landing files appended to the wide table, with their file and line."""
    from .sinks import wide_table as W

    return W.landed_rows(spark, _appended(spark, folder))


def landing_file_status(spark: SparkSession, folder: str) -> DataFrame:
    from .sources import landing as L

    return L.file_status(*_landing(spark, folder))


def landing_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    from .sources import landing as L

    return L.bad_lines(*_landing(spark, folder))


def landing_ignored_files(spark: SparkSession, folder: str) -> DataFrame:
    from .sources import landing as L

    return L.ignored_files(_landing(spark, folder)[0])


def landing_duplicate_files(spark: SparkSession, folder: str) -> DataFrame:
    from .sources import landing as L

    return L.duplicate_files(_landing(spark, folder)[0])


def landing_folder_summary(spark: SparkSession, folder: str) -> DataFrame:
    from .sources import landing as L

    return L.folder_summary(*_landing(spark, folder))


# ---------------------------------------------------------------- jobs
#
# Each job works in fresh folders under the session's shared checkpoint
# folder (spark.checkpoint.dir) and returns what it wrote, read back.


def star_build_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build, write and commit the six star tables; rows per table."""
    from .plans import jobs as J
    from .session import fresh_dir

    return J.star_build(spark, read_wide(spark, folder), fresh_dir(spark, "star"))


def star_build_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """A committed build, a build stopped after two tables, then a full rerun."""
    from .plans import jobs as J
    from .session import fresh_dir
    from .sinks.tables import read_committed
    from .schema import STAR_TABLES

    root = fresh_dir(spark, "star")
    wide = read_wide(spark, folder)
    J.star_build(spark, wide, root)
    J.build_star_tables(spark, wide, root, tables=["dim_customer", "dim_store"])
    counts = J.star_build(spark, wide, root)
    read_committed(spark, root, STAR_TABLES)
    return counts


def superseded_runs_cleanup(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and finished runs of each star and report table after old runs were removed while new ones were being written."""
    from functools import reduce

    from pyspark.sql import functions as F

    from .plans import jobs as J
    from .schema import STAR_TABLES
    from .session import fresh_dir
    from .sinks import tables as T

    wide, star_root, report_root = read_wide(spark, folder), fresh_dir(spark, "star"), fresh_dir(spark, "reports")
    for _ in range(2):
        J.star_build(spark, wide, star_root)
        J.report_build(spark, star_root, report_root)
    J.build_star_tables(spark, wide, star_root, tables=["dim_store", "dim_seller"])
    begun = R.report(J.read_star(spark, star_root), "report_time_monthly")
    T.write_report(begun, T.table_version_path(report_root, "report_time_monthly", T.new_run_id()))
    counts = []
    for root, names in ((star_root, STAR_TABLES), (report_root, list(R.REPORTS))):
        T.remove_superseded(spark, root)
        for name, table in T.read_committed(spark, root, names).items():
            kept = len(T.finished_runs(spark, root, name))
            counts.append(table.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows"), F.lit(kept).cast("bigint").alias("finished_runs")))
    return reduce(DataFrame.unionByName, counts)


def reports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Star build, then all eighteen reports written and committed; rows per report."""
    from .plans import jobs as J
    from .session import fresh_dir

    star_root = fresh_dir(spark, "star")
    J.star_build(spark, read_wide(spark, folder), star_root)
    return J.report_build(spark, star_root, fresh_dir(spark, "reports"))


def sellers_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every seller's revenue, sales, average check and customers, written and read back."""
    from .plans import jobs as J
    from .session import fresh_dir

    return J.seller_report_build(spark, _star(spark, folder, ()), fresh_dir(spark, "sellers"))


def report_sort_order(spark: SparkSession, folder: str) -> DataFrame:
    """Reports written with their display rank, read back: per report rows, rank span, order breaks."""
    from .plans import jobs as J
    from .session import fresh_dir

    star_root, report_root = fresh_dir(spark, "star"), fresh_dir(spark, "reports")
    J.star_build(spark, read_wide(spark, folder), star_root)
    J.report_build(spark, star_root, report_root, ranked=True)
    return J.display_order_summary(spark, report_root)


def fact_sales_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Fact written by sale year and month (twice: the rerun replaces it); rows per month."""
    from .plans import jobs as J
    from .session import fresh_dir

    path = fresh_dir(spark, "fact-by-month")
    fact = _star(spark, folder)["fact_sales"]
    J.write_fact_by_month(fact, path)
    J.write_fact_by_month(fact, path)
    return J.fact_month_counts(spark, path)


def wide_load_append(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table after appending every loadable landing file with fresh ids."""
    from .sinks import wide_table as W

    return W.read(spark, _appended(spark, folder))


def landing_resume_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per landing file after a load of a part of the files and two loads of all of them."""
    from pyspark.sql import functions as F

    from .plans import jobs as J
    from .session import fresh_dir
    from .sinks import wide_table as W

    files, layout = _landing(spark, folder)
    path = fresh_dir(spark, "wide")
    W.create(spark, path, read_wide(spark, folder))
    for arrived in (files.where(F.crc32("path") % 2 == 0), files, files):
        W.append_landing(spark, path, arrived, layout)
    return J.rows_per_file(spark, path, files)


def landing_to_reports_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Load new deliveries, rebuild the star from the grown wide table, rebuild reports."""
    from pyspark.sql import functions as F

    from .plans import jobs as J
    from .session import fresh_dir
    from .sinks import wide_table as W

    star_root = fresh_dir(spark, "star")
    star_counts = J.star_build(spark, W.read(spark, _appended(spark, folder)), star_root)
    report_counts = J.report_build(spark, star_root, fresh_dir(spark, "reports"))
    return star_counts.unionByName(report_counts.select(F.col("report_name").alias("table_name"), "rows"))


def refresh_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """After a refresh from new deliveries: all revenue, and what each mart shows, leaves out or has lost."""
    from .plans import jobs as J
    from .session import fresh_dir
    from .sinks import wide_table as W
    from .sinks.tables import read_committed

    star_root, report_root = fresh_dir(spark, "star"), fresh_dir(spark, "reports")
    wide = W.read(spark, _appended(spark, folder))
    J.star_build(spark, wide, star_root)
    J.report_build(spark, star_root, report_root)
    return Q.revenue_reconciliation(wide, read_committed(spark, report_root, [name for name, _, _ in Q.MART_REVENUE.values()]))


def landing_file_recall(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table after each delivery folder recalled its latest loaded file."""
    from pyspark.sql import functions as F

    from .plans import jobs as J
    from .session import fresh_dir
    from .sinks import wide_table as W

    path = _appended(spark, folder)
    arrived = W.file_reports(spark, path).where("status = 'Imported' and rows > 0").join(_landing(spark, folder)[0].select("path", "landed_at"), "path")
    latest = arrived.groupBy("folder").agg(F.max_by("path", F.struct("landed_at", "file_number")).alias("path"))
    J.recall_files(spark, path, latest, fresh_dir(spark, "star"), fresh_dir(spark, "reports"))
    return W.read(spark, path)


def monthly_report_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue before and after each delivery folder, for the months it changes."""
    from .plans import jobs as J

    return J.monthly_revisions(read_wide(spark, folder), *_landing(spark, folder))


def duplicate_sales_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table without repeated sales, after star and reports were rebuilt from it."""
    from .plans import jobs as J
    from .session import fresh_dir
    from .sinks import wide_table as W

    path = fresh_dir(spark, "wide")
    W.create(spark, path, read_wide(spark, folder))
    J.repair_duplicates(spark, path, fresh_dir(spark, "star"), fresh_dir(spark, "reports"))
    return W.read(spark, path)


def missing_keys_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Keys that sales lacked and got from others with the same contact or product text, after star and reports were rebuilt."""
    from .plans import jobs as J
    from .session import fresh_dir
    from .sinks import wide_table as W

    path = fresh_dir(spark, "wide")
    W.create(spark, path, read_wide(spark, folder))
    J.recover_keys(spark, path, fresh_dir(spark, "star"), fresh_dir(spark, "reports"))
    return W.filled_cells(spark, path)


def star_conformed_build(spark: SparkSession, folder: str) -> DataFrame:
    """Stores and suppliers of a star with one id for all spellings of a key, with their sales and revenue."""
    from .plans import jobs as J
    from .session import fresh_dir

    return J.conformed_build(spark, read_wide(spark, folder), fresh_dir(spark, "star"), fresh_dir(spark, "reports"))


def expired_customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table after personal data of customers without a sale in two years was erased everywhere."""
    from .plans import jobs as J
    from .session import fresh_dir
    from .sinks import wide_table as W

    path, star_root, report_root = fresh_dir(spark, "wide"), fresh_dir(spark, "star"), fresh_dir(spark, "reports")
    W.create(spark, path, read_wide(spark, folder))
    J.star_build(spark, W.read(spark, path), star_root)
    J.report_build(spark, star_root, report_root)
    J.erase_expired_customers(spark, path, star_root, report_root)
    return W.read(spark, path)


def star_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Star from the wide table, then the loaded landing folders merged in one by one (the first one twice)."""
    from pyspark.sql import functions as F

    from .plans import jobs as J
    from .schema import WIDE_COLUMNS
    from .session import fresh_dir
    from .sinks import wide_table as W

    wide = read_wide(spark, folder)
    star_root = fresh_dir(spark, "star")
    J.start_incremental_star(spark, wide, star_root)
    wide_path = fresh_dir(spark, "wide")
    W.create(spark, wide_path, wide)
    folders = J.load_landing(spark, wide_path, *_landing(spark, folder))
    landed = W.read_with_lineage(spark, wide_path).where(F.col("source_folder").isNotNull())
    J.merge_loads(spark, star_root, landed.select(*WIDE_COLUMNS, F.concat(F.lit("landing:"), "source_folder").alias("load")))
    for f in folders[:1]:
        J.merge_into_star(spark, star_root, landed.where(F.col("source_folder") == f).select(*WIDE_COLUMNS), f"landing:{f}")
    return J.incremental_star_counts(spark, star_root)


def time_monthly_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly report from the wide table, then all landing files merged in (twice: the second adds nothing)."""
    from .plans import jobs as J
    from .session import fresh_dir

    files, layout = _landing(spark, folder)
    root = fresh_dir(spark, "monthly")
    J.start_monthly_report(spark, root, read_wide(spark, folder))
    J.upsert_monthly_report(spark, root, files, layout)
    J.upsert_monthly_report(spark, root, files, layout)
    return J.current_monthly_report(spark, root)


def _derby() -> tuple[str, dict]:
    import uuid

    url = f"jdbc:derby:memory:sales_{uuid.uuid4().hex[:8]};create=true"
    return url, {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension written to a relational table (twice, replacing it) and read back."""
    from .sources.jdbc import replace_and_read_back

    url, props = _derby()
    product = S.dim_product(read_wide(spark, folder))
    replace_and_read_back(product, url, "dim_product", props)
    return replace_and_read_back(product, url, "dim_product", props)


def wide_partitioned_read(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table written to a relational store and read back in eight id slices."""
    from .sinks.tables import write_jdbc
    from .sources.jdbc import read_in_slices

    url, props = _derby()
    write_jdbc(read_wide(spark, folder), url, "mock_data", props, "overwrite")
    return read_in_slices(spark, url, "mock_data", props, "id", 8)


def wide_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """The wide table exported as ten numbered CSV files and loaded back with new ids."""
    from .operators.ids import consecutive_ids
    from .schema import SALE_COLUMNS
    from .session import fresh_dir
    from .sources import landing as L
    from .sources.csv_files import export_numbered_csv, read_files_whole

    root = fresh_dir(spark, "csv")
    paths = export_numbered_csv(read_wide(spark, folder), f"{root}/landing/export")
    files = read_files_whole(spark, paths, relative_to=root)
    rows = L.loaded_rows(files, read_layout(spark, folder))
    numbered = consecutive_ids(rows, ["folder", "file_number", "line"], 0)
    return numbered.select("id", *SALE_COLUMNS)
