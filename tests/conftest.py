"""Shared fixtures: one local Spark session and DuckDB views over test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 tables comes from the
environment variable TEST_DATA_DIR.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from sales_star.schema import WIDE_COLUMNS


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="sales-star-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("sales-star-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ("mock_data", "landing_files", "wide_columns"):
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def delivery(spark, wide, parts: list[tuple[str, int]]):
    """Landing files with a few sales each, made up from the wide table; the seller's country differs by folder."""
    import csv
    import io

    rows = [r.asDict() for r in wide.where("sale_seller_id is not null").orderBy("id").limit(5).collect()]
    files = []
    for folder, number in parts:
        text = io.StringIO()
        out = csv.writer(text)
        out.writerow(WIDE_COLUMNS)
        for i, row in enumerate(rows, 1):
            changed = row | {"id": i, "sale_seller_id": 900_000 + i, "seller_country": folder, "product_description": "plain"}
            out.writerow([changed[c] for c in WIDE_COLUMNS])
        files.append((f"landing/{folder}/mock_data_{number}.csv", text.getvalue()))
    return spark.createDataFrame(files, "path string, body string").withColumn("landed_at", F.current_timestamp())


def files_read(df) -> int:
    """How often ``df``, which has run, read stored tables."""
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0].count("FileScan")
