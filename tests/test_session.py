"""Tests of the session set-up: where the geometry functions come from."""

from __future__ import annotations

import os
import tempfile

import pyspark
import pytest

from floodkit import session
from floodkit.plans.exports import banded
from floodkit.sources.sinks import write_dataset


def test_geometry_jar_builds_from_the_running_jvm(spark, tmp_path, monkeypatch):
    """Neither the folder of the Python package nor an earlier build is needed."""
    monkeypatch.setattr(pyspark, "__file__", str(tmp_path / "nowhere" / "__init__.py"))
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    jar = session.build_geo_jar(spark)
    assert os.path.dirname(jar) == str(tmp_path) and os.path.getsize(jar) > 0


def test_unknown_coordinate_system_is_an_error(spark):
    session.prepare(spark)
    with pytest.raises(Exception, match="unsupported srid 2154"):
        spark.sql("SELECT geo_transform(geo_from_wkt('POINT (1 2)'), 2154, 3035) AS g").collect()


def test_only_true_collections_collapse(spark):
    session.prepare(spark)
    collapse = lambda wkt: spark.sql(f"SELECT geo_to_wkt(geo_collapse_collection(geo_from_wkt('{wkt}'))) AS g").first()[0]
    assert collapse("MULTIPOINT ((1 2), (3 4))") == "MULTIPOINT ((1 2), (3 4))"
    assert collapse("MULTILINESTRING ((0 0, 1 1), (2 2, 3 3))") == "MULTILINESTRING ((0 0, 1 1), (2 2, 3 3))"
    assert collapse("GEOMETRYCOLLECTION (POINT (1 2), POLYGON ((0 0, 1 0, 1 1, 0 0)))") == "POLYGON ((0 0, 1 0, 1 1, 0 0))"
    assert collapse("GEOMETRYCOLLECTION (POINT (1 2))") is None


def test_folders_get_few_files(spark, tmp_path):
    rows = spark.range(4000, numPartitions=16).selectExpr("id % 4 AS k", "id")
    write_dataset(rows, str(tmp_path / "d"), ["k"])
    assert len(list((tmp_path / "d").glob("k=*/*.parquet"))) == 4
    assert spark.read.parquet(str(tmp_path / "d")).count() == 4000


def test_tiles_keep_every_band(spark):
    tiles = spark.createDataFrame([(1, 0, 0, 2, 1, [5.0, None]), (1, 0, 0, 1, 2, [1.0, 2.0]), (1, 1, 0, 2, 1, [None, 7.0])], "file_id long, tx long, ty long, band int, n_valid int, cells array<float>")
    got = {r.tx: (r.n_valid, r.bands, r.cells) for r in banded(tiles, ["file_id", "tx", "ty"]).collect()}
    assert got == {0: (2, [1, 2], [1.0, 2.0, 5.0, -9999.0]), 1: (0, [2], [-9999.0, 7.0])}
