"""Reading the tables the jobs start from.

Parquet is the columnar default: Spark prunes columns and pushes filters into
the scan, so a report that needs four fact columns reads four.  Tables are
addressed as ``<folder>/<name>.parquet``, or as plain folders written by the
star and report jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import path_exists


def table_path(spark: SparkSession, folder: str, name: str) -> str:
    """Path of table ``name`` in ``folder``: ``name.parquet`` if present, else ``name``."""
    file_path = f"{folder.rstrip('/')}/{name}.parquet"
    return file_path if path_exists(spark, file_path) else f"{folder.rstrip('/')}/{name}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(spark, folder, name))


def read_wide(spark: SparkSession, folder: str) -> DataFrame:
    """The wide sales table ``mock_data`` of ``folder``."""
    return read_table(spark, folder, "mock_data")


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Landed CSV files: one row per file with its path, full text and arrival time."""
    return read_table(spark, folder, "landing_files")


def read_layout(spark: SparkSession, folder: str) -> DataFrame:
    """The catalogue of the wide layout (``wide_columns``)."""
    return read_table(spark, folder, "wide_columns")
