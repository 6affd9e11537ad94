"""Landing-area CSV deliveries into wide sales rows.

A delivery is a folder of files ``mock_data_1.csv`` ... ``mock_data_10.csv``;
each file holds a header and one line per sale in the wide column order.
Files arrive as rows of a table (path, full text, arrival time).  A numbered
file loads whole or not at all: any bad line skips the file, never its
neighbours.  Files with other names are listed but never loaded.

Dialect: comma separated, ``"`` quoted with doubled inner quotes, quoted
fields may span lines, an unquoted empty field is null and a quoted empty
field is empty text.

All of it is built-in expressions: two patterns cut a text into records and a
record into fields, and the checks of the 50 columns are generated from the
``wide_columns`` catalogue.  Files are spread over the cluster by path once;
a file's lines then stay together, so its verdict needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..schema import WIDE_TYPES

# File names the numbered load reads: mock_data_1.csv ... mock_data_10.csv.
NUMBERED_NAME = r"^mock_data_([1-9]|10)\.csv$"
FILE_NUMBERS = list(range(1, 11))

# One record (group 1) and its line end; quotes may span lines, and a quote that never
# closes takes the rest of the text.  At the end of a text it matches once more, empty.
RECORD = r'((?:[^"\r\n]++|"[^"]*+")*+(?:"[^"]*+\z)?)(?:\r\n|\n|\r|\z)'
# One field with the comma before it.
FIELD = r',((?:[^",]++|"[^"]*+")*+(?:"[^"]*+\z)?)'


def occurrences(text: str, part: str) -> Column:
    """How often ``part`` (ASCII) occurs in column ``text``; much faster than a pattern on long texts."""
    left = F.octet_length(F.replace(F.col(text), F.lit(part), F.lit("")))
    return ((F.octet_length(text) - left) / len(part)).cast("long")


def line_ends(text: str) -> Column:
    """Number of line ends (``\\r\\n``, ``\\n`` or ``\\r``) in column ``text``."""
    return occurrences(text, "\n") + occurrences(text, "\r") - occurrences(text, "\r\n")


def _fields(raw: Column) -> Column:
    """Values of a record: null if empty, without their outer quotes and with doubled quotes halved."""
    quoted = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), raw), F.lit(FIELD), F.lit(1)),
        lambda v: F.when(v == "", None)
        .when(F.contains(v, F.lit('"')), F.replace(F.regexp_replace(v, r'"((?:[^"]++|"")*+)"', "$1"), F.lit('""'), F.lit('"')))
        .otherwise(v),
    )
    plain = F.transform(F.split(raw, ","), lambda v: F.when(v != "", v))
    return F.when(F.contains(raw, F.lit('"')), quoted).otherwise(plain)


def landing_lines(files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every data line (after the header) of every landed file, split into fields.

    Returns path, the columns in ``keep``, line (from 1), raw, unterminated and fields.
    A final line end does not start another line; an empty line inside the text is a
    line of one null field.  Files are first spread over the cluster's task slots by
    path, whatever the layout of the table they came from.
    """
    slots = files.sparkSession.sparkContext.defaultParallelism
    records = F.regexp_extract_all("body", F.lit(RECORD), F.lit(1)).alias("records")
    without_last = F.slice("records", F.lit(1), F.size("records") - 1)
    return (
        files.select("path", *keep, "body")
        .repartition(slots, "path")
        .select("path", *keep, records)
        .select("path", *keep, F.posexplode_outer(without_last).alias("line", "raw"))
        .where(F.col("line") > 0)
        .select("path", *keep, "line", "raw", (occurrences("raw", '"') % 2 == 1).alias("unterminated"))
        .withColumn("fields", _fields(F.col("raw")))
    )


def with_file_parts(files: DataFrame) -> DataFrame:
    """Adds folder (path without file name), file name and file number (1-10 or null)."""
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    number = F.regexp_extract(name, NUMBERED_NAME, 1)
    return files.select(
        "*",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        name.alias("file_name"),
        F.when(number != "", number.cast("int")).alias("file_number"),
    )


# ----------------------------------------------------------- field checks


class Layout:
    """The declared wide layout (``wide_columns``), read once on the driver.

    The catalogue has one row per column (50, fixed), so collecting it is
    bounded; it becomes the list of checks and casts applied to each line.
    """

    def __init__(self, layout: DataFrame):
        self.columns = [r.asDict() for r in layout.orderBy("position").collect()]
        self.width = len(self.columns)

    @staticmethod
    def of(layout: "DataFrame | Layout") -> "Layout":
        return layout if isinstance(layout, Layout) else Layout(layout)

    def _value(self, i: int) -> Column:
        return F.element_at(F.col("fields"), i + 1)

    def problem(self, i: int) -> Column:
        """Reason text when field ``i`` breaks its declared type, else null."""
        spec = self.columns[i]
        name, kind = spec["column_name"], (spec["sql_type"] or "").upper()
        v = self._value(i)
        t = F.trim(v)
        checks: list[tuple[Column, str]] = []
        if spec.get("not_null"):
            checks.append((v.isNull(), f"{name}: null in a not-null column"))
        if kind == "INTEGER":
            ok = t.rlike(r"^[+-]?[0-9]+$") & F.expr("try_cast(trim(element_at(fields, %d)) AS int)" % (i + 1)).isNotNull()
            checks.append((v.isNotNull() & ~ok, f"{name}: not an integer"))
        elif kind == "NUMERIC":
            p, s = int(spec["num_precision"]), int(spec["num_scale"] or 0)
            shape = t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
            fits = F.expr(f"try_cast(trim(element_at(fields, {i + 1})) AS decimal({p},{s}))").isNotNull()
            checks.append((v.isNotNull() & ~shape, f"{name}: not a number"))
            checks.append((v.isNotNull() & ~fits, f"{name}: out of range for numeric({p},{s})"))
        elif kind == "VARCHAR" and spec.get("max_length") is not None:
            n = int(spec["max_length"])
            checks.append((F.char_length(v) > n, f"{name}: longer than {n} characters"))
        reason = None
        for cond, text in reversed(checks):
            reason = F.when(cond, F.lit(text)) if reason is None else F.when(cond, F.lit(text)).otherwise(reason)
        return reason if reason is not None else F.lit(None).cast("string")

    def reason(self) -> Column:
        """First reason a line is bad, or null for a good line."""
        per_field = [self.problem(i) for i in range(self.width)]
        return F.when(F.col("unterminated"), F.lit("unterminated quoted field")).when(
            F.size("fields") != self.width,
            F.concat(F.lit(f"expected {self.width} fields, found "), F.size("fields").cast("string")),
        ).otherwise(F.coalesce(*per_field))

    def typed(self) -> list[Column]:
        """The business columns (all but ``id``) cast to their wide types."""
        out = []
        for i, spec in enumerate(self.columns):
            name = spec["column_name"]
            if name == "id":
                continue
            kind = WIDE_TYPES.get(name, "string")
            v = self._value(i)
            if kind == "string":
                out.append(v.alias(name))
            else:
                out.append(F.expr(f"try_cast(trim(element_at(fields, {i + 1})) AS {kind})").alias(name))
        return out


def checked_lines(files: DataFrame, layout: "DataFrame | Layout") -> DataFrame:
    """Every data line of every file with its path and its bad-line reason (null if good)."""
    spec = Layout.of(layout)
    return landing_lines(files).withColumn("reason", spec.reason())


# ------------------------------------------------------------- verdicts


def file_verdicts(files: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per landed file: folder, number, lines, and its first bad line."""
    per_file = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(F.col("reason").isNotNull(), F.struct("line", "reason"))).alias("first_bad"),
    )
    return (
        with_file_parts(files.select("path", "landed_at"))
        .join(per_file, "path", "left")
        .select(
            "path",
            "folder",
            "file_name",
            "file_number",
            "landed_at",
            F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
            "first_bad",
        )
    )


def loaded_rows(files: DataFrame, layout: "DataFrame | Layout", keep: tuple[str, ...] = ()) -> DataFrame:
    """Wide sales rows of every numbered file without a bad line.

    Columns: folder, file_number, line, the file columns in ``keep`` and the 49
    business columns.  Each data line of a loaded file gives one row; a byte-identical copy of a file
    loads again, as the load reads every numbered file it finds.  Only
    numbered files are parsed, each once: a file's verdict is a window over
    its own lines, which all sit in one partition after the parse.
    """
    spec = Layout.of(layout)
    numbered = with_file_parts(files.select("path", "body", *keep)).where(F.col("file_number").isNotNull())
    lines = landing_lines(numbered, keep).withColumn("reason", spec.reason())
    judged = with_file_parts(lines).withColumn(
        "_file_bad", F.max(F.col("reason").isNotNull()).over(Window.partitionBy("path"))
    )
    return judged.where(~F.col("_file_bad")).select("folder", "file_number", "line", *keep, *spec.typed())


def file_status(files: DataFrame, layout: "DataFrame | Layout") -> DataFrame:
    """Per folder with any file and file number 1-10: Imported or Skipped, rows, error."""
    lines = checked_lines(files, layout)
    verdicts = file_verdicts(files, lines).where(F.col("file_number").isNotNull())
    folders = with_file_parts(files.select("path")).select("folder").distinct()
    numbers = files.sparkSession.createDataFrame([(n,) for n in FILE_NUMBERS], "file_number int")
    grid = folders.crossJoin(F.broadcast(numbers))
    joined = grid.join(verdicts, ["folder", "file_number"], "left")
    missing = F.col("path").isNull()
    bad = F.col("first_bad").isNotNull()
    return joined.select(
        "folder",
        "file_number",
        F.when(missing | bad, F.lit("Skipped")).otherwise(F.lit("Imported")).alias("status"),
        F.when(missing | bad, F.lit(0)).otherwise(F.col("lines")).cast("bigint").alias("rows"),
        F.when(missing, F.lit("file not found"))
        .when(
            bad,
            F.concat(F.lit("line "), F.col("first_bad.line").cast("string"), F.lit(": "), F.col("first_bad.reason")),
        )
        .otherwise(F.lit(""))
        .alias("error"),
    )


def bad_lines(files: DataFrame, layout: DataFrame) -> DataFrame:
    """Every bad data line of every landed file, numbered or not, with its reason."""
    reason = Layout.of(layout).reason()
    # Exploding the one reason keeps the filter above the split; pushed below, it would split a line again for every check.
    judged = landing_lines(files).select("path", "line", "raw", F.explode_outer(F.array(reason)).alias("reason"))
    return judged.where(F.col("reason").isNotNull())


def ignored_files(files: DataFrame) -> DataFrame:
    """Landed files the numbered load never reads, with their folder."""
    return with_file_parts(files.select("path")).where(F.col("file_number").isNull()).select("path", "folder")


def duplicate_files(files: DataFrame) -> DataFrame:
    """Files that are byte-for-byte copies of an earlier file (by path) in the same folder.

    Equal SHA-256 digest and length identify a copy, so no text is shuffled.
    """
    parts = with_file_parts(files.select("path", "body")).select(
        "path", "folder", F.sha2("body", 256).alias("_h"), F.length("body").alias("_n")
    )
    firsts = parts.groupBy("folder", "_h", "_n").agg(F.min("path").alias("original_path"))
    return parts.join(firsts, ["folder", "_h", "_n"]).where(F.col("path") != F.col("original_path")).select(
        "path", "original_path"
    )


def folder_summary(files: DataFrame, layout: DataFrame) -> DataFrame:
    """Per delivery folder: files imported and skipped (of 1-10), rows, last arrival."""
    status = file_status(files, layout).groupBy("folder").agg(
        F.sum((F.col("status") == "Imported").cast("long")).alias("imported"),
        F.sum((F.col("status") == "Skipped").cast("long")).alias("skipped"),
        F.sum("rows").alias("rows"),
    )
    arrivals = with_file_parts(files.select("path", "landed_at")).groupBy("folder").agg(
        F.max("landed_at").alias("last_landed_at")
    )
    return status.join(arrivals, "folder").select(
        "folder",
        F.col("imported").cast("bigint").alias("imported"),
        F.col("skipped").cast("bigint").alias("skipped"),
        F.col("rows").cast("bigint").alias("rows"),
        "last_landed_at",
    )


# ------------------------------------------------------------ reference SQL

# Landed files the numbered load never reads, as DuckDB SQL.
IGNORED_FILES_SQL = r"""
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder FROM landing_files
WHERE NOT regexp_full_match(regexp_extract(path, '([^/]*)$', 1), 'mock_data_([1-9]|10)\.csv')
"""

# Byte-for-byte copies of an earlier file in the same folder, as DuckDB SQL.
DUPLICATE_FILES_SQL = r"""
WITH f AS (SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder, body FROM landing_files),
g AS (SELECT folder, body, min(path) AS original_path FROM f GROUP BY folder, body HAVING count(*) >= 2)
SELECT f.path, g.original_path FROM f JOIN g USING (folder, body) WHERE f.path <> g.original_path
"""
