"""The wide sales table as a set of loads behind a record.

Each load writes its rows to a folder of its own and then one line to the record.
The line appears in one step (a rename), and a load without it is never read, so
a job stopped anywhere leaves either the old table or the new one.

``<path>/rows/load=<id>``      rows, with the landing file and line they came from
``<path>/files/load=<id>``     report of each landing file: status, rows, error
``<path>/removed/load=<id>``   rows that a repair or a recall took out
``<path>/filled/load=<id>``    cells that were null and got a value later
``<path>/record/<n>.json``     load id, first and last row id, rows; ``whole`` if the
                               load replaces everything before it, ``erased`` if it also
                               replaces the rows taken out before it

A load may come from a batch or from a stream: a file counts as loaded once it is in a
recorded report, so a micro-batch that a restart repeats finds nothing to do.  Loads
into one table run one after another; one that finds the record changed since it
began fails and can be started again.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from ..operators.ids import running_offsets
from ..operators.membership import with_candidates, with_membership
from ..schema import SALE_COLUMNS, WIDE_COLUMNS, WIDE_TYPES
from ..session import list_dirs, list_files, write_once
from ..sources import landing as L
from .tables import delete_folder, new_run_id

LINEAGE = {"source_folder": "string", "source_file_number": "int", "source_line": "int"}
_RECORD = "number int, load string, whole boolean, erased boolean, first_id bigint, last_id bigint, rows bigint"
_FILES = "path string, folder string, file_number int, status string, rows bigint, error string"
_CELLS = "id bigint, column_name string, value string"

#: Folders of rows that this process wrote: what it may remove again.
_WRITTEN: set[str] = set()


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in columns.items())


def loads(spark: SparkSession, path: str) -> list[Row]:
    """Recorded loads in order, the earliest first; one short row each."""
    names = [n for n in list_files(spark, f"{path}/record") if n.endswith(".json")]
    if not names:
        return []
    return spark.read.schema(_RECORD).json([f"{path}/record/{n}" for n in names]).orderBy("number").collect()


def _current(record: list[Row]) -> list[Row]:
    """The loads that make up the table now: the newest whole one and those after it."""
    start = max((i for i, load in enumerate(record) if load.whole), default=0)
    return record[start:]


def _read(spark: SparkSession, path: str, part: str, record: list[Row], schema: str) -> DataFrame:
    folders = [f"{path}/{part}/load={load.load}" for load in record]
    if not folders:
        return spark.createDataFrame([], f"{schema}, load string")
    return spark.read.schema(f"{schema}, load string").option("basePath", f"{path}/{part}").parquet(*folders)


def read_with_lineage(spark: SparkSession, path: str, record: list[Row] | None = None) -> DataFrame:
    """The wide table, now or as of ``record``, with the landing folder, file number and line of each row, and its load."""
    return _read(spark, path, "rows", _current(record or loads(spark, path)), _schema({c: WIDE_TYPES[c] for c in WIDE_COLUMNS} | LINEAGE))


def read(spark: SparkSession, path: str) -> DataFrame:
    """The 50 columns of the wide table."""
    return read_with_lineage(spark, path).select(*WIDE_COLUMNS)


def landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """The rows that came from landing files: folder, file_number, line and the 49 columns besides ``id``."""
    rows = read_with_lineage(spark, path).where(F.col("source_folder").isNotNull())
    return rows.select(F.col("source_folder").alias("folder"), F.col("source_file_number").alias("file_number"), F.col("source_line").alias("line"), *SALE_COLUMNS)


def file_reports(spark: SparkSession, path: str, record: list[Row] | None = None) -> DataFrame:
    """One row per landing file that was loaded or skipped so far, or up to ``record``."""
    return _read(spark, path, "files", _current(record or loads(spark, path)), _FILES)


def _write_rows(rows: DataFrame, folder: str) -> tuple[int | None, int | None, int]:
    seen = Observation()
    _WRITTEN.add(folder)
    rows.observe(seen, F.min("id").alias("first"), F.max("id").alias("last"), F.count(F.lit(1)).alias("rows")).write.parquet(folder)
    return seen.get["first"], seen.get["last"], seen.get["rows"]


def _commit(spark: SparkSession, path: str, before: list[Row], load: str, whole: bool, ids: tuple, erased: bool = False) -> None:
    line = {"number": len(before), "load": load, "whole": whole, "erased": erased, "first_id": ids[0], "last_id": ids[1], "rows": ids[2]}
    write_once(spark, f"{path}/record/{len(before):012d}.json", json.dumps(line))


def create(spark: SparkSession, path: str, wide: DataFrame) -> None:
    """Create the table from ``wide`` unless it exists; its rows keep their ids."""
    record = loads(spark, path)
    if record:
        return
    load = new_run_id()
    rows = wide.select(*[F.col(c).cast(WIDE_TYPES[c]).alias(c) for c in WIDE_COLUMNS], *[F.lit(None).cast(t).alias(c) for c, t in LINEAGE.items()])
    ids = _write_rows(rows, f"{path}/rows/load={load}")
    spark.createDataFrame([], _FILES).write.parquet(f"{path}/files/load={load}")
    _commit(spark, path, record, load, True, ids)


def append_landing(spark: SparkSession, path: str, files: DataFrame, layout: "DataFrame | L.Layout") -> str | None:
    """Append the rows of every numbered landing file that is not loaded yet; returns the load's id.

    New ids lie above every id the table ever had: each file gets a range as long as its
    text has lines, and a row's id is its place there.  Files are parsed once; only
    skipped ones are read again, for the reason.  Returns None when there is nothing to load.
    """
    record, layout = loads(spark, path), L.Layout.of(layout)
    known = _read(spark, path, "files", _current(record), _FILES).select("path")
    numbered = L.with_file_parts(files.select("path", "body", "landed_at")).where(F.col("file_number").isNotNull())
    waiting = numbered.join(known, "path", "left_anti").select("path", "folder", "file_number", (L.line_ends("body") + 1).alias("lines"))
    # Stored, so files that arrive from now on are left to the next load.
    pending = running_offsets(waiting, ["path"], "lines", "offset")
    if pending.isEmpty():
        return None

    last = max((r.last_id for r in record if r.last_id is not None), default=0)
    # One short row per file is sent to all tasks, so texts are shuffled only to be parsed.
    places = pending.select("path", (F.lit(last) + F.col("offset")).alias("offset"))
    chosen = files.select("path", "body", "landed_at").join(F.broadcast(places), "path")
    rows = L.loaded_rows(chosen, layout, keep=("offset",)).select(
        (F.col("offset") + F.col("line")).cast("bigint").alias("id"),
        *SALE_COLUMNS,
        F.col("folder").alias("source_folder"),
        F.col("file_number").alias("source_file_number"),
        F.col("line").cast("int").alias("source_line"),
    )
    load = new_run_id()
    ids = _write_rows(rows, f"{path}/rows/load={load}")

    written = spark.read.parquet(f"{path}/rows/load={load}")
    held = written.groupBy(F.col("source_folder").alias("folder"), F.col("source_file_number").alias("file_number")).agg(F.count(F.lit(1)).alias("rows"))
    counted = pending.join(held, ["folder", "file_number"], "left")
    without = chosen.join(F.broadcast(counted.where("rows is null").select("path")), "path")
    problems = L.file_verdicts(without, L.checked_lines(without, layout)).select("path", "first_bad")
    bad = F.col("first_bad").isNotNull()
    counted.join(problems, "path", "left").select(
        "path",
        "folder",
        "file_number",
        F.when(bad, "Skipped").otherwise("Imported").alias("status"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(bad, F.format_string("line %d: %s", "first_bad.line", "first_bad.reason")).otherwise("").alias("error"),
    ).write.parquet(f"{path}/files/load={load}")
    _commit(spark, path, record, load, False, ids)
    return load


def remove_duplicates(spark: SparkSession, path: str) -> int:
    """Take rows out that equal one of smaller id in all other columns; returns their number.

    The rows removed are kept with ``kept_id``, the id of the row that stayed for them (see
    ``removed_rows``).  All other rows keep their ids and values.  Copies are found by the
    digest of a row, and one that holds a third of the table is counted before it is shuffled.
    Only ids and digests are compared; of whole rows, only those to be removed are shuffled.
    """
    record = loads(spark, path)
    table = read_with_lineage(spark, path).drop("load")
    digest = F.unhex(F.sha2(F.to_json(F.struct(*SALE_COLUMNS), {"ignoreNullFields": "false"}), 256))
    copies = table.groupBy(digest.alias("_row")).agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeated = table.select("id", digest.alias("_row")).join(copies, "_row").where("id > kept_id").distinct().checkpoint(eager=True)
    marked = with_candidates(table, repeated.select("id"), "id", "_marked").where("_marked").drop("_marked")
    load = new_run_id()
    _, _, removed = _write_rows(marked.withColumn("_row", digest).join(repeated, ["id", "_row"]).drop("_row"), f"{path}/removed/load={load}")
    if removed:
        gone = spark.read.parquet(f"{path}/removed/load={load}").select("id")
        _replace(spark, path, record, load, with_membership(table, gone, "id", "_gone").where(~F.col("_gone")), file_reports(spark, path))
    return removed


def recall(spark: SparkSession, path: str, files: DataFrame) -> int:
    """Take out exactly the rows that came from the landing files whose ``path`` is in ``files``; returns their number.

    The files stay in the report as ``Recalled``, so later loads leave them out, also
    one that had not arrived yet.  Files recalled before change nothing.  The rows
    removed are kept, without a ``kept_id`` (see ``removed_rows``).
    """
    record = loads(spark, path)
    reports = file_reports(spark, path, record).drop("load")
    asked = L.with_file_parts(files.select("path").where("path is not null").distinct())
    # Stored, since every step below needs it and ``files`` may be costly.
    new = asked.join(reports.where("status = 'Recalled'"), "path", "left_anti").select("path", "folder", "file_number").checkpoint(eager=True)
    if new.isEmpty():
        return 0
    # One short row per file is sent to all tasks, so the table is not shuffled.
    origin = F.broadcast(new.select(F.col("folder").alias("source_folder"), F.col("file_number").alias("source_file_number")))
    table, load = read_with_lineage(spark, path, record).drop("load"), new_run_id()
    recalled = table.join(origin, ["source_folder", "source_file_number"], "left_semi")
    _, _, removed = _write_rows(recalled.withColumn("kept_id", F.lit(None).cast("bigint")), f"{path}/removed/load={load}")
    marked = new.select("path", "folder", "file_number", F.lit("Recalled").alias("status"), F.lit(0).cast("bigint").alias("rows"), F.lit("").alias("error"))
    left = table.join(origin, ["source_folder", "source_file_number"], "left_anti")
    _replace(spark, path, record, load, left, reports.join(new, "path", "left_anti").unionByName(marked))
    return removed


def fill(spark: SparkSession, path: str, cells: DataFrame, record: list[Row] | None = None) -> int:
    """Give null cells of the table the values in ``cells`` (id, column_name, value as text); returns their number.

    Each cell may occur once.  The cells are kept (see ``filled_cells``).  Only rows that
    get a value are shuffled.  ``record`` holds the loads that ``cells`` were worked out from,
    if that was done before: nothing is filled if another load came in between.
    """
    record, load = record or loads(spark, path), new_run_id()
    _, _, filled = _write_rows(cells.select("id", "column_name", "value"), f"{path}/filled/load={load}")
    if filled:
        stored = spark.read.schema(_CELLS).parquet(f"{path}/filled/load={load}")
        names = [r.column_name for r in stored.select("column_name").distinct().collect()]  # at most one per column
        values = stored.groupBy("id").agg(*[F.max(F.when(F.col("column_name") == c, F.col("value"))).alias(f"_{c}") for c in names])
        table = with_candidates(read_with_lineage(spark, path).drop("load"), stored.select("id"), "id", "_marked")
        given = table.where("_marked").join(values, "id", "left").withColumns({c: F.coalesce(c, F.col(f"_{c}").cast(WIDE_TYPES[c])) for c in names})
        _replace(spark, path, record, load, table.where("not _marked").unionByName(given.select(*table.columns)), file_reports(spark, path))
    return filled


def filled_cells(spark: SparkSession, path: str) -> DataFrame:
    """Every cell that ``fill`` gave a value: id, column_name, value."""
    folders = set(list_dirs(spark, f"{path}/filled"))
    return _read(spark, path, "filled", [r for r in loads(spark, path) if f"load={r.load}" in folders], _CELLS).drop("load")


def erase(spark: SparkSession, path: str, owners: DataFrame, columns: list[str]) -> int:
    """Set ``columns`` to null in all rows whose key is in ``owners`` (one column, no value twice); returns the rows changed.

    Rows that repairs and recalls took out are changed too.  The table is replaced
    whole or not at all.  Afterwards older versions are removed (see ``remove_older``).
    """
    record, load, (key,) = loads(spark, path), new_run_id(), owners.columns
    held = reduce(lambda a, b: a | b, [F.col(c).isNotNull() for c in columns])
    marked = [
        with_membership(rows.drop("load"), owners, key, "_owned")
        for rows in (read_with_lineage(spark, path), removed_rows(spark, path))
    ]
    changed = sum(rows.where(F.col("_owned") & held).count() for rows in marked)
    if changed:
        table, removed = [rows.withColumns({c: F.when(~F.col("_owned"), F.col(c)) for c in columns}).drop("_owned") for rows in marked]
        _write_rows(removed, f"{path}/removed/load={load}")
        _replace(spark, path, record, load, table, file_reports(spark, path), erased=True)
    return changed


def remove_older(spark: SparkSession, path: str) -> list[str]:
    """Delete the rows stored before the last erasure; returns the folders left to others.

    Only folders that this process wrote are deleted.  A load that began before the
    erasure and is not recorded yet can never be recorded, so its rows go too.
    """
    record = loads(spark, path)
    last = max((i for i, load in enumerate(record) if load.erased), default=None)
    if last is None:
        return []
    newer, left = {f"load={load.load}" for load in record[last:]}, []
    for part in ("rows", "removed"):
        for name in list_dirs(spark, f"{path}/{part}"):
            folder = f"{path}/{part}/{name}"
            if name in newer:
                continue
            if folder in _WRITTEN:
                delete_folder(spark, folder)
                _WRITTEN.discard(folder)
            else:
                left.append(folder)
    return left


def _replace(spark: SparkSession, path: str, record: list[Row], load: str, rows: DataFrame, reports: DataFrame, erased: bool = False) -> None:
    """Record ``rows`` and the file ``reports`` as the whole table from now on."""
    first, last, size = _write_rows(rows.select(*WIDE_COLUMNS, *LINEAGE), f"{path}/rows/load={load}")
    reports.drop("load").write.parquet(f"{path}/files/load={load}")
    last = max((i for i in [last, *(r.last_id for r in record)] if i is not None), default=None)  # ids are never given again
    _commit(spark, path, record, load, True, (first, last, size), erased)


def removed_rows(spark: SparkSession, path: str) -> DataFrame:
    """Every row that repairs and recalls took out, with ``kept_id``."""
    schema = _schema({c: WIDE_TYPES[c] for c in WIDE_COLUMNS} | LINEAGE | {"kept_id": "bigint"})
    record, folders = loads(spark, path), set(list_files(spark, f"{path}/removed"))
    start = max((i for i, load in enumerate(record) if load.erased), default=0)
    return _read(spark, path, "removed", [r for r in record[start:] if f"load={r.load}" in folders], schema)
