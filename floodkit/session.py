"""Session set-up: geometry functions and the lineage-cutting folder.

The geometry functions are Java UDFs over the JTS library that ships with Spark.
They are compiled once per machine from ``functions/java/FloodGeo.java`` (or taken
from a prebuilt jar named by the ``floodkit.geo.jar`` setting or the
``FLOODKIT_GEO_JAR`` environment variable) and attached with ``ADD JAR``, which
also ships the jar to every executor.
"""

from __future__ import annotations

import hashlib
import os
import subprocess
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SOURCE = os.path.join(os.path.dirname(__file__), "functions", "java", "FloodGeo.java")
_LOCK = threading.Lock()
_ATTACHED_FLAG = "floodkit.geo.attached"

# SQL name -> (nested class, return type) of every geometry function.
GEO_FUNCTIONS: dict[str, tuple[str, T.DataType | str]] = {
    "geo_wkb_valid": ("WkbValid", T.BooleanType()),
    "geo_type": ("GeomType", T.StringType()),
    "geo_is_empty": ("IsEmpty", T.BooleanType()),
    "geo_num_points": ("NumPoints", T.IntegerType()),
    "geo_num_polygons": ("NumPolygons", T.IntegerType()),
    "geo_area": ("Area", T.DoubleType()),
    "geo_bounds": ("Bounds", T.ArrayType(T.DoubleType())),
    "geo_buffer0": ("Buffer0", T.BinaryType()),
    "geo_polygonal": ("Polygonal", T.BinaryType()),
    "geo_collapse_collection": ("CollapseCollection", T.BinaryType()),
    "geo_polygon_parts": ("PolygonParts", T.ArrayType(T.BinaryType())),
    "geo_intersects": ("Intersects", T.BooleanType()),
    "geo_intersection": ("Intersection", T.BinaryType()),
    "geo_difference": ("Difference", T.BinaryType()),
    "geo_union_all": ("UnionAll", T.BinaryType()),
    "geo_join_parts": ("JoinParts", T.BinaryType()),
    "geo_union_any": ("UnionAny", T.BinaryType()),
    "geo_clip_box": ("ClipBox", T.BinaryType()),
    "geo_grid_pieces": ("GridPieces", T.ArrayType(T.BinaryType())),
    "geo_covers_point": ("CoversPoint", T.BooleanType()),
    "geo_from_wkt": ("FromWkt", T.BinaryType()),
    "geo_to_wkt": ("ToWkt", T.StringType()),
    "geo_transform_xy": ("TransformXY", T.ArrayType(T.DoubleType())),
    "geo_transform": ("Transform", T.BinaryType()),
    "geo_cell_parts": ("CellParts", "array<struct<gx:bigint,gy:bigint,part:binary>>"),
    "geo_trim_in_order": ("TrimInOrder", T.ArrayType(T.BinaryType())),
    "geo_cut_block": (
        "CutBlock",
        "array<struct<cx:bigint,cy:bigint,tx:bigint,ty:bigint,left:int,top:int,across:int,cells:array<float>>>",
    ),
    "geo_join_pieces": ("JoinPieces", "struct<n_valid:int,cells:array<float>>"),
    "geo_place_cells": ("PlaceCells", "struct<n_valid:int,cells:array<float>>"),
    "geo_warp_block": ("WarpBlock", "struct<ix0:bigint,iy0:bigint,across:int,cells:array<float>>"),
}


# One class of each library that the source compiles against.
_COMPILED_AGAINST = (
    "org.locationtech.jts.geom.Geometry",
    "org.apache.spark.sql.api.java.UDF1",
    "org.apache.spark.sql.SparkSession",
    "scala.collection.Seq",
)


def _class_path(spark: SparkSession) -> str:
    """Jars (or folders) the running JVM loaded JTS, Spark and Scala from."""
    jvm = spark._jvm
    loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
    found = []
    for name in _COMPILED_AGAINST:
        source = jvm.java.lang.Class.forName(name, False, loader).getProtectionDomain().getCodeSource()
        path = jvm.java.nio.file.Paths.get(source.getLocation().toURI()).toString()
        if path not in found:
            found.append(path)
    return os.pathsep.join(found)


def _jdk_tool(spark: SparkSession, name: str) -> str:
    """Path of a JDK command of the running JVM, or its bare name to search ``PATH``."""
    home = spark._jvm.java.lang.System.getProperty("java.home")
    path = os.path.join(home, "bin", name)
    return path if os.path.exists(path) else name


def build_geo_jar(spark: SparkSession) -> str:
    """Compile the geometry UDFs into a jar and return its path.

    The class path is taken from the running JVM, wherever Spark is installed.

    The jar is cached in the system temporary folder under the hash of the source,
    so each machine compiles at most once per version of the source.
    """
    with open(_SOURCE, "rb") as fh:
        digest = hashlib.sha256(fh.read()).hexdigest()[:16]
    target = os.path.join(tempfile.gettempdir(), f"floodkit-geo-{digest}.jar")
    if os.path.exists(target):
        return target
    with _LOCK:
        if os.path.exists(target):
            return target
        build = tempfile.mkdtemp(prefix="floodkit-geo-build-")
        classes = os.path.join(build, "classes")
        os.makedirs(classes)
        done = subprocess.run(
            [_jdk_tool(spark, "javac"), "-proc:none", "-nowarn", "-cp", _class_path(spark), "-d", classes, _SOURCE],
            capture_output=True,
            text=True,
        )
        if done.returncode != 0:
            raise RuntimeError("compiling the geometry functions failed:\n" + done.stderr)
        staged = os.path.join(build, "floodkit-geo.jar")
        subprocess.run([_jdk_tool(spark, "jar"), "cf", staged, "-C", classes, "."], check=True, capture_output=True)
        os.replace(staged, target)
    return target


def attach_geo(spark: SparkSession) -> None:
    """Register the ``geo_*`` SQL functions on ``spark`` (idempotent per session)."""
    if spark.conf.get(_ATTACHED_FLAG, "false") == "true":
        return
    jar = spark.conf.get("floodkit.geo.jar", None) or os.environ.get("FLOODKIT_GEO_JAR") or build_geo_jar(spark)
    spark.sql(f"ADD JAR '{jar}'")
    for name, (cls, rtype) in GEO_FUNCTIONS.items():
        spark.udf.registerJavaFunction(name, f"FloodGeo${cls}", rtype)
    spark.conf.set(_ATTACHED_FLAG, "true")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage, as the cluster names it.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="floodkit-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used for intermediate results that later steps read several times (for
    example to size a grid and then to join on it), so expensive geometry work
    is not repeated; the checkpoint lives in the shared checkpoint folder, so it
    survives the loss of an executor.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame, *by: str) -> DataFrame:
    """``df`` dealt by ``by`` (``fid`` if not given) over a few tasks per core.

    Geometry work takes long for its bytes. Files hold whole layers, so one task would get
    all large outlines, and after a shuffle Spark merges partitions of few bytes until some
    cores have nothing to do; a number of partitions that is asked for stays.
    """
    return df.repartition(max(8, df.sparkSession.sparkContext.defaultParallelism * 4), *(by or ("fid",)))


def output_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """Folder where job ``name`` writes its datasets for the inputs in ``source``.

    Taken from the ``floodkit.output.dir`` setting; without it, a folder beside the
    checkpoint folder, which a cluster must place on shared storage anyway. Outputs
    of different input folders are kept apart, so resumable jobs only ever resume
    their own work.
    """
    base = spark.conf.get("floodkit.output.dir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/floodkit-output"
    if source is not None:
        # A path with a scheme means the same from everywhere.
        place = source.rstrip("/") if "://" in source else os.path.abspath(source)
        tag = hashlib.sha1(place.encode()).hexdigest()[:12]
        base = f"{base.rstrip('/')}/{tag}"
    return f"{base.rstrip('/')}/{name}"


def prepare(spark: SparkSession) -> SparkSession:
    """Attach the geometry functions and make sure a checkpoint folder is known."""
    attach_geo(spark)
    checkpoint_dir(spark)
    return spark
