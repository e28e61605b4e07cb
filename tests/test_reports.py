"""Reports on a few made-up rectangles whose areas can be worked out by hand."""

from __future__ import annotations

import unicodedata
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from floodkit.functions import geo
from floodkit.plans import hazard, rasters, reports
from floodkit.session import prepare
from floodkit.sources.tables import SCHEMAS

EAST, NORTH = 4_300_000, 2_500_000


def box(x0: float, y0: float, x1: float, y1: float) -> str:
    x0, x1, y0, y1 = EAST + x0, EAST + x1, NORTH + y0, NORTH + y1
    return f"POLYGON (({x0} {y0}, {x1} {y0}, {x1} {y1}, {x0} {y1}, {x0} {y0}))"


@pytest.fixture
def put(spark, tmp_path):
    """Writes a table from dictionaries, with WKT as ``geometry`` and missing columns null."""
    prepare(spark)

    def write(name: str, rows: list[dict]) -> str:
        schema = SCHEMAS[name]
        wkt = "struct<" + ",".join(f"{f.name}:{'string' if f.name == 'geometry' else f.dataType.simpleString()}" for f in schema) + ">"
        d = spark.createDataFrame([tuple(r.get(f.name) for f in schema) for r in rows], wkt)
        if "geometry" in schema.names:
            d = d.withColumn("geometry", geo.from_wkt("geometry"))
        d.write.mode("overwrite").parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    write("district_bounds", [
        {"boundary_id": 1, "adb": "A", "srid": 3035, "geometry": box(0, 0, 100, 100)},
        {"boundary_id": 2, "adb": "B", "srid": 3035, "geometry": box(100, 0, 150, 100)},
        {"boundary_id": 3, "adb": "B", "srid": 3035, "geometry": box(150, 0, 200, 100)},
        {"boundary_id": 4, "adb": "C", "srid": 3035, "geometry": box(900, 0, 950, 100)},
    ])
    write("layer_catalog", [
        {"layer_id": 1, "layer_name": "mosaico_HPH_2020", "srid": 3035, "fields": []},
        {"layer_id": 2, "layer_name": "river_H_zones", "srid": 3035, "adb": "A", "fields": [], "file_format": "gpkg"},
        {"layer_id": 3, "layer_name": "no_class", "srid": 3035, "adb": "B", "fields": [], "file_format": "gpkg"},
    ])
    return write


def test_sources_are_compared_on_common_ground(spark, put):
    root = put("hazard_zones", [
        {"fid": 1, "layer_id": 1, "geometry": box(50, 0, 150, 10)},
        {"fid": 2, "layer_id": 1, "geometry": box(50, 0, 150, 10)},
        {"fid": 3, "layer_id": 2, "geometry": box(0, 0, 60, 10)},
        {"fid": 4, "layer_id": 3, "geometry": box(120, 5, 180, 15)},
        {"fid": 5, "layer_id": 3, "geometry": None},
    ])
    got = {r.adb: tuple(r)[1:] for r in reports.source_overlap_report(spark, root).collect()}
    assert got == {"A": pytest.approx((400, 500, 100)), "B": pytest.approx((350, 450, 150)), "C": (0, 0, 0)}


def test_changes_between_the_last_two_deliveries(spark, put):
    days = [datetime(2025, 1, d) for d in (1, 2, 3)]
    rows = [
        (1, days[0], 20, box(0, 50, 90, 90)),  # an older delivery that no longer counts
        (1, days[1], 20, box(0, 0, 50, 10)),
        (1, days[1], 100, box(80, 0, 120, 10)),
        (1, days[2], 20, box(10, 0, 30, 10)),
        (1, days[2], 20, box(30, 0, 60, 10)),
        (1, days[2], 20, box(30, 0, 60, 10)),
        (1, days[2], 200, box(80, 0, 120, 10)),
        (2, days[1], 20, box(0, 0, 50, 10)),  # delivered only once
    ]
    root = put("zone_deliveries", [dict(zip(("zone_id", "layer_id", "delivered_at", "rp", "geometry"), (i, *r))) for i, r in enumerate(rows)])
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.hazard_change_report(spark, root).collect()}
    assert got == {
        (1, "A", 20): pytest.approx((500, 500, 100, 100)),
        (1, "A", 100): pytest.approx((200, 0, 0, 200)),
        (1, "B", 100): pytest.approx((200, 0, 0, 200)),
        (1, "A", 200): pytest.approx((0, 200, 200, 0)),
        (1, "B", 200): pytest.approx((0, 200, 200, 0)),
    }


def test_rivers_are_grouped_whatever_their_spelling(spark, put):
    names = ["Fiume  Pò", unicodedata.normalize("NFD", "fiume pò "), "FIUME PÒ", "Fiume Po", None, "  "]
    zones = [{"fid": i, "layer_id": 2, "element_name": n, "geometry": box(10 * i, 0, 10 * i + 20, 10)} for i, n in enumerate(names)]
    got = {r.river: (r.adb, r.n_zones, r.area) for r in reports.river_hazard_summary(spark, put("hazard_zones", zones)).collect()}
    assert got == {"fiume pò": ("A", 3, pytest.approx(400)), "fiume po": ("A", 1, pytest.approx(200)), None: ("A", 2, pytest.approx(300))}


def test_depths_of_each_class_match_cell_by_cell_tests(spark, data_dir):
    prepare(spark)
    root = f"{data_dir}/sf0.001"
    got = {(r.adb, r.rp): tuple(r)[2:] for r in reports.depth_by_hazard_class(spark, root).collect()}
    zones = hazard.district_map_rows(spark, root).select("adb", "rp", "geometry").persist()
    at = geo.transform_xy((F.col("ix") + 0.5) * 5.0, (F.col("iy") + 0.5) * 5.0, F.lit(3035), F.lit(32632))
    cells = rasters.depth_mosaic(spark, root).withColumn("at", at)
    hit = cells.crossJoin(F.broadcast(zones)).where(geo.covers_point("geometry", F.col("at")[0], F.col("at")[1]))
    hit = hit.select("adb", "rp", "ix", "iy", "depth").distinct().groupBy("adb", "rp").agg(F.count("*") * 25.0, F.avg("depth"), F.max("depth"))
    want = {(r.adb, r.rp): (0, None, None) for r in zones.collect()} | {tuple(r)[:2]: pytest.approx(tuple(r)[2:]) for r in hit.collect()}
    assert got == want
