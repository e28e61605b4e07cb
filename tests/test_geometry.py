"""Geometry functions and operators on small rows built here, plus odd cases."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from floodkit.functions import geo
from floodkit.operators.aggregate import connected_components
from floodkit.session import prepare


@pytest.fixture(scope="module")
def gs(spark):
    return prepare(spark)


def wkt_rows(spark, rows, cols="fid long, wkt string"):
    df = spark.createDataFrame(rows, cols)
    return df.withColumn("geometry", geo.from_wkt("wkt")).drop("wkt")


def box(x0, y0, x1, y1):
    return f"POLYGON(({x0} {y0},{x1} {y0},{x1} {y1},{x0} {y1},{x0} {y0}))"


def test_repair_keeps_one_lobe_of_a_bow_tie(gs):
    df = wkt_rows(gs, [(1, "POLYGON((0 0,4 4,4 0,0 4,0 0))"), (2, "LINESTRING(0 0,1 1)"), (3, "POLYGON EMPTY")])
    got = {r.fid: r for r in df.select("fid", geo.area(geo.buffer0("geometry")).alias("a"), geo.area("geometry").alias("raw")).collect()}
    assert got[1].a == pytest.approx(4.0)
    assert got[1].raw == pytest.approx(0.0)
    assert got[2].a == 0.0 and got[3].a == 0.0


def test_control_points(gs):
    df = gs.createDataFrame([(10.0, 52.0, 3035), (9.0, 0.0, 32632), (12.0, 45.0, 7791)], "x double, y double, srid int")
    rows = df.select("srid", geo.transform_xy("x", "y", F.lit(4326), "srid").alias("p")).collect()
    by = {r.srid: r.p for r in rows}
    assert by[3035][0] == pytest.approx(4321000.0, abs=1e-6) and by[3035][1] == pytest.approx(3210000.0, abs=1e-6)
    assert by[32632][0] == pytest.approx(500000.0, abs=1e-6) and by[32632][1] == pytest.approx(0.0, abs=1e-6)
    back = df.select(
        geo.transform_xy(geo.transform_xy("x", "y", F.lit(4326), "srid")[0], geo.transform_xy("x", "y", F.lit(4326), "srid")[1], "srid", F.lit(4326)).alias("q"), "x", "y"
    ).collect()
    for r in back:
        assert r.q[0] == pytest.approx(r.x, abs=1e-8) and r.q[1] == pytest.approx(r.y, abs=1e-8)


def test_components_resolve_a_long_chain(gs):
    n = 1000
    edges = gs.createDataFrame([(i + 1, i) for i in range(n - 1)] + [(5000, 5001)], "src long, dst long")
    nodes = gs.createDataFrame([(i,) for i in range(n)] + [(5000,), (5001,), (7000,)], "id long")
    comp = {r.id: r.component for r in connected_components(nodes, edges).collect()}
    assert all(comp[i] == 0 for i in range(n))
    assert comp[5000] == comp[5001] == 5000 and comp[7000] == 7000


def test_components_match_union_find(gs):
    rnd = random.Random(3)
    pairs = [(rnd.randrange(300), rnd.randrange(300)) for _ in range(250)]
    parent = list(range(300))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    want = {}
    for i in range(300):
        want.setdefault(find(i), []).append(i)
    want = {i: min(members) for members in want.values() for i in members}
    nodes = gs.createDataFrame([(i,) for i in range(300)], "id long")
    got = {r.id: r.component for r in connected_components(nodes, gs.createDataFrame(pairs, "src long, dst long")).collect()}
    assert got == want


def test_parts_cut_along_a_grid_are_joined_to_the_outline(gs):
    outline = "POLYGON((0 0,50 3,47 40,9 45,0 0),(10 10,12 30,30 28,10 10))"
    df = wkt_rows(gs, [(1, outline), (2, f"MULTIPOLYGON({outline[7:]},((60 60,70 60,70 70,60 70,60 60)))")])
    parts = df.select("fid", geo.area("geometry").alias("a"), F.transform(geo.cell_parts("geometry", F.lit(3.7)), lambda p: p["part"]).alias("parts"))
    got = parts.select("fid", "a", F.size("parts").alias("n"), geo.join_parts("parts").alias("g"))
    for r in got.select("fid", "a", "n", geo.area("g").alias("b"), geo.num_polygons("g").alias("p")).collect():
        assert r.n > 100 and r.b == pytest.approx(r.a, rel=1e-12) and r.p == r.fid


def test_overlapping_parts_count_once_when_joined(gs):
    df = wkt_rows(gs, [(1, box(0, 0, 4, 4)), (2, box(2, 2, 6, 6)), (3, box(3, 3, 4, 4))])
    joined = df.agg(geo.join_parts(F.collect_list("geometry")).alias("g")).select(geo.area("g")).first()[0]
    assert joined == pytest.approx(28.0)


def test_rectangles_that_cover_the_rest_settle_it(gs):
    # The square has a further vertex on one side; the last shape has the same box but leaves corners free.
    square, octagon = "POLYGON((0 0,5 0,10 0,10 10,0 10,0 0))", "POLYGON((2 0,8 0,10 2,10 8,8 10,2 10,0 8,0 2,2 0))"
    df = gs.createDataFrame([(square, octagon)], "s string, o string").select(geo.from_wkt("s").alias("s"), geo.from_wkt("o").alias("o"))
    r = df.select(
        geo.area(geo.union_all(F.array("o", "s"))), geo.area(geo.difference("o", "s")), geo.area(geo.difference("s", "o"))
    ).first()
    assert tuple(r) == (pytest.approx(100.0), 0.0, pytest.approx(8.0))
