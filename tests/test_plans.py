"""Physical plans: spatial joins are equi-joins and scans read only what they need."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from floodkit.operators.spatial_join import box_pairs, with_bounds
from floodkit.plans import rasters
from floodkit.session import prepare
from floodkit.sources.tables import read_table


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.001"


def test_box_join_is_an_equi_join(spark, root):
    prepare(spark)
    z = with_bounds(read_table(spark, root, "hazard_zones").select("layer_id", "fid", "geometry"))
    p = plan(box_pairs(z, z, keys=["layer_id"], left_id="fid", right_id="fid", cell=100.0, extra=F.col("l_id") < F.col("r_id")))
    assert "CartesianProduct" not in p and "BroadcastNestedLoopJoin" not in p
    assert "SortMergeJoin" in p or "BroadcastHashJoin" in p or "ShuffledHashJoin" in p


def test_window_read_pushes_the_band_filter_and_prunes_columns(spark, root):
    p = plan(rasters.read_window(spark, root))
    assert "EqualTo(band,1)" in p.split("PushedFilters:")[1].split("]")[0]
    assert "ReadSchema: struct<file_id:bigint,band:int,bx:int,by:int,cells:array<float>>" in p
