"""Shared fixtures: one local Spark session and the folder of input tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01``, ``sf0.1``
and ``odd``; the tests use the small scales.
"""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

TABLES = (
    "layer_catalog",
    "hazard_zones",
    "district_bounds",
    "raster_files",
    "depth_blocks",
    "warped_files",
    "publish_targets",
)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="floodkit-tests-")
    s = (
        SparkSession.builder.master("local[4]")
        .appName("floodkit-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    s.conf.set("floodkit.output.dir", os.path.join(scratch, "output"))
    s.sparkContext.setLogLevel("ERROR")
    yield s
    s.stop()


def duck(root: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every input table of ``root`` registered as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, repr(x) if not isinstance(x, (int, float)) else x) for x in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
        return abs(a.timestamp() - b.timestamp()) < 1e-3
    return a == b


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-9) -> None:
    """Both frames hold the same multiset of rows (columns by name, floats within ``tol``)."""
    assert list(got.columns) == list(want.columns)
    g = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    w = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=_key)
    assert len(g) == len(w), f"{len(g)} rows, expected {len(w)}"
    for a, b in zip(g, w):
        assert all(_close(x, y, tol) for x, y in zip(a, b)), f"{a} != {b}"
