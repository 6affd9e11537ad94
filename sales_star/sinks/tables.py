"""Writing star and report tables so that readers only ever see whole runs.

A run writes every table of a set (the six star tables, or the eighteen
reports) into its own folder ``<root>/<table>/run=<run id>`` and, only after
all of them are written, a commit record ``<root>/_commits/run=<run id>``
holding each table's row count.  Readers take the newest committed run, so a
job stopped part way leaves no half-written table visible and a rerun simply
commits a newer run: each table is replaced whole or not at all, and all
tables of a set always come from the same run.

Run ids sort by start time, so "newest" is a string maximum.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..functions.fill import fill_defaults
from ..session import list_dirs, path_exists


#: Tables of each run that this process finished, by root folder and run id: what it may remove again.
_FINISHED: dict[tuple[str, str], list[str]] = {}


def new_run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def table_version_path(root: str, table: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{table}/run={run_id}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Write ``df`` as Parquet at ``path`` (default: replace what is there).

    Returns the number of rows written, observed during the write itself,
    so counting costs no second pass.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(path)
    return int(seen.get["rows"])


def write_report(df: DataFrame, path: str, mode: str = "overwrite") -> int:
    """Null-fill a report (empty text, zero numbers) and write it; returns its rows."""
    return write_table(fill_defaults(df), path, mode)


def commit_run(spark: SparkSession, root: str, run_id: str, counts: dict[str, int]) -> DataFrame:
    """Record a finished run with the row count of each of its tables."""
    rows = spark.createDataFrame(list(counts.items()), "table_name string, rows bigint")
    rows.coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/_commits/run={run_id}")
    _FINISHED[root, run_id] = list(counts)
    return spark.read.parquet(f"{root.rstrip('/')}/_commits/run={run_id}")


def latest_run(spark: SparkSession, root: str) -> str | None:
    """Newest committed run under ``root``, or None when nothing is committed."""
    base = f"{root.rstrip('/')}/_commits"
    runs = [d[len("run="):] for d in list_dirs(spark, base) if d.startswith("run=")]
    done = [r for r in runs if path_exists(spark, f"{base}/run={r}/_SUCCESS")]
    return max(done) if done else None


def read_committed(spark: SparkSession, root: str, tables: list[str]) -> dict[str, DataFrame]:
    """The tables of the newest committed run."""
    run_id = latest_run(spark, root)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {root}")
    return {name: spark.read.parquet(table_version_path(root, name, run_id)) for name in tables}


def finished_runs(spark: SparkSession, root: str, table: str) -> list[str]:
    """Committed runs whose data for ``table`` is still stored, oldest first."""
    done = set(list_dirs(spark, f"{root.rstrip('/')}/_commits"))
    return [d[len("run="):] for d in list_dirs(spark, f"{root.rstrip('/')}/{table}") if d in done]


def remove_superseded(spark: SparkSession, root: str) -> list[str]:
    """Delete the data of this process's finished runs under ``root``, all but the newest finished run.

    Readers take the newest finished run, so they lose nothing, and neither does a run
    still being written: it has no commit record.  Runs of other processes are left
    to them.  A run's record goes last, so a clean-up that was stopped finds the rest
    when it is repeated.  Returns the ids of the runs removed.
    """
    newest, removed = latest_run(spark, root), []
    for made_in, run_id in sorted(_FINISHED):
        if made_in == root and run_id != newest:
            for table in _FINISHED[made_in, run_id]:
                delete_folder(spark, table_version_path(root, table, run_id))
            delete_folder(spark, f"{root.rstrip('/')}/_commits/run={run_id}")
            del _FINISHED[made_in, run_id]
            removed.append(run_id)
    return removed


def older_folders(spark: SparkSession, root: str, tables: list[str]) -> list[str]:
    """Folders of ``tables`` still stored from runs that began before the newest finished one."""
    newest = f"run={latest_run(spark, root) or ''}"
    return [f"{root.rstrip('/')}/{t}/{d}" for t in tables for d in list_dirs(spark, f"{root.rstrip('/')}/{t}") if d < newest]


def delete_folder(spark: SparkSession, path: str) -> None:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict, mode: str = "overwrite") -> None:
    """Write ``df`` to a relational table (``overwrite`` drops and recreates it)."""
    df.write.mode(mode).jdbc(url, table, properties=properties)


def write_report_jdbc(
    df: DataFrame, url: str, table: str, properties: dict, create_table_options: str | None = None
) -> None:
    """Null-fill a report and replace relational ``table`` with it.

    ``create_table_options`` is appended to the CREATE TABLE statement, for
    stores that need a table clause (an engine, a sort key); report stores
    take no nulls, hence the fill.
    """
    writer = fill_defaults(df).write.mode("overwrite")
    if create_table_options:
        writer = writer.option("createTableOptions", create_table_options)
    writer.jdbc(url, table, properties=properties)
