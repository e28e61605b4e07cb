"""Export and load jobs: feature layers to datasets, depth tiles to tables.

Feature layers are written as Parquet, one folder per layer or class. Tile
tables go to a database over JDBC when ``floodkit.jdbc.url`` is set (the
password is read from the environment variable named by
``floodkit.jdbc.password_env``, never from a table); without it they are written
as Parquet tables under the job's output folder, with the same rows.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodkit.operators.batches import run_in_batches
from floodkit.operators.raster import block_tiles
from floodkit.plans.rasters import CHUNK, TILE, check_tile_constraints, plan_chunks
from floodkit.session import checkpoint_dir, output_dir
from floodkit.sources import layers as L
from floodkit.sources.sinks import path_exists, read_dataset, write_dataset
from floodkit.sources.tables import read_table

NODATA = -9999.0
# Chunks written before they are recorded as loaded.
CHUNKS_AT_ONCE = 256


def write_vector_layers(spark: SparkSession, root: str) -> DataFrame:
    """Write every zone with a geometry as one dataset per layer; return a manifest per layer.

    The manifest is counted from the data read back, so it reports what was written.
    """
    checkpoint_dir(spark)
    z = L.zones(spark, root).where(F.col("geometry").isNotNull())
    rows = z.select(
        "layer_id",
        "fid",
        "source_fid",
        "competent_authority",
        "element_name",
        "source_of_flooding",
        "characteristic_of_flooding",
        "mechanism_of_flooding",
        "return_period",
        "return_period_num",
        "determination_method",
        "legenda",
        "geometry",
        F.col("layer_srid").alias("srid"),
        "loaded_at",
    )
    path = output_dir(spark, "vector_layers", root)
    write_dataset(rows, path, ["layer_id"])
    back = read_dataset(spark, path, rows)
    counts = back.groupBy("layer_id", "srid").agg(F.count(F.lit(1)).alias("n_rows"))
    names = read_table(spark, root, "layer_catalog").select("layer_id", "layer_name")
    return counts.join(names, "layer_id").select("layer_id", "layer_name", "srid", "n_rows")


def write_container_layers(spark: SparkSession, root: str) -> DataFrame:
    """Write one container per class holding one layer per source layer; return the layers written."""
    checkpoint_dir(spark)
    z = L.zones(spark, root).where(F.col("geometry").isNotNull() & F.col("name_risk").isNotNull() & F.col("national_risk").isNull())
    rows = z.select(
        F.col("name_risk").alias("risk"),
        "container",
        "layer_name",
        "fid",
        "source_fid",
        "element_name",
        "return_period",
        "return_period_num",
        "geometry",
        F.col("layer_srid").alias("srid"),
    )
    path = output_dir(spark, "class_containers", root)
    write_dataset(rows, path, ["risk", "container", "layer_name"])
    back = read_dataset(spark, path, rows)
    return back.groupBy("risk", "container", "layer_name").agg(F.count(F.lit(1)).alias("n_rows"))


# ------------------------------------------------------------------ tile tables


def _jdbc(spark: SparkSession) -> tuple[str | None, dict]:
    url = spark.conf.get("floodkit.jdbc.url", None)
    props = {}
    user = spark.conf.get("floodkit.jdbc.user", None)
    if user:
        props["user"] = user
    env = spark.conf.get("floodkit.jdbc.password_env", None)
    if env and os.environ.get(env):
        props["password"] = os.environ[env]
    return url, props


def store_table(df: DataFrame, table: str, source: str, mode: str = "overwrite") -> None:
    """Write ``df`` as table ``table``: over JDBC when configured, else as Parquet.

    ``source`` is the input folder the rows were made from; Parquet tables of
    different inputs are kept apart.
    """
    spark = df.sparkSession
    url, props = _jdbc(spark)
    if url:
        df.write.mode(mode).jdbc(url, table, properties=props)
    else:
        df.write.mode(mode).parquet(output_dir(spark, f"tables/{table}", source))


def read_stored_table(spark: SparkSession, table: str, source: str, like: DataFrame) -> DataFrame:
    """Read back a table written by :func:`store_table`."""
    url, props = _jdbc(spark)
    if url:
        return spark.read.jdbc(url, table, properties=props).select(*like.columns)
    return read_dataset(spark, output_dir(spark, f"tables/{table}", source), like)


def tile_rows(blocks: DataFrame, files: DataFrame, width: int, height: int) -> DataFrame:
    """Tiles for loading, one row per file and tile with a valid cell in any band.

    ``cells`` holds the cells of all ``bands`` with nodata as -9999, ``n_valid`` counts the
    valid cells of band 1; the footprint is in the file's CRS, clipped to the raster.
    """
    t = banded(block_tiles(blocks, files, width, height), ["file_id", "tx", "ty"])
    g = files.select("file_id", "srid", "x0", "y0", "res_x", "res_y", "width", "height")
    x_end = F.least((F.col("tx") + 1) * width, F.col("width"))
    y_end = F.least((F.col("ty") + 1) * height, F.col("height"))
    return t.join(g, "file_id").select(
        "file_id",
        "tx",
        "ty",
        "srid",
        "n_valid",
        (F.col("x0") + F.col("tx") * width * F.col("res_x")).alias("xmin"),
        (F.col("y0") - y_end * F.col("res_y")).alias("ymin"),
        (F.col("x0") + x_end * F.col("res_x")).alias("xmax"),
        (F.col("y0") - F.col("ty") * height * F.col("res_y")).alias("ymax"),
        "bands",
        "cells",
    )


def banded(tiles: DataFrame, keys: list[str]) -> DataFrame:
    """One row per tile from one per tile and band: ``keys, n_valid, bands, cells``.

    ``cells`` holds the cells of the first of ``bands``, then those of the next, so both
    are plain arrays that databases store.
    """
    cells = F.transform("cells", lambda x: F.coalesce(x, F.lit(NODATA).cast("float")))
    rows = tiles.groupBy(*keys).agg(
        F.coalesce(F.max(F.when(F.col("band") == 1, F.col("n_valid"))), F.lit(0)).cast("int").alias("n_valid"),
        F.sort_array(F.collect_list(F.struct("band", cells.alias("cells")))).alias("b"),
    )
    return rows.select(*keys, "n_valid", F.col("b.band").alias("bands"), F.flatten("b.cells").alias("cells"))


def load_tiles_to_database(
    spark: SparkSession, root: str, file_id: int | None = None, table: str = "depth_tiles", srid: int | None = None, tile: tuple[int, int] = (TILE, TILE)
) -> DataFrame:
    """Load a raster (all rasters by default) with all its bands as a table of tiles in one pass.

    The rows are sorted by footprint so the stored table can be searched by location
    (Parquet min/max statistics, or an index built by the database), and the raster
    constraints and extent are stored beside it. A failed load raises instead of
    reporting success. Returns the table's rows after loading.
    """
    checkpoint_dir(spark)
    f = read_table(spark, root, "raster_files")
    if file_id is not None:
        f = f.where(F.col("file_id") == file_id)
    rows = tile_rows(read_table(spark, root, "depth_blocks"), f, tile[0], tile[1])
    if srid is not None:
        rows = rows.withColumn("srid", F.lit(int(srid)))
    rows = rows.repartitionByRange("srid", "xmin", "ymin").sortWithinPartitions("srid", "xmin", "ymin")
    rows = rows.select("file_id", "tx", "ty", "srid", "n_valid", "xmin", "ymin", "xmax", "ymax", "bands", "cells")
    store_table(rows, table, root)
    constraints = check_tile_constraints(spark, root).join(
        f.select("collection").distinct(), "collection", "left_semi"
    )
    store_table(constraints, f"{table}_constraints", root)
    loaded = read_stored_table(spark, table, root, rows)
    return loaded.select("file_id", "tx", "ty", "srid", "n_valid", "xmin", "ymin", "xmax", "ymax")


def load_tiles_chunked(
    spark: SparkSession,
    root: str,
    table: str = "depth_tiles_chunked",
    attempts: int = 3,
    chunk: int = CHUNK,
    tile: int = TILE,
    batch: int = CHUNKS_AT_ONCE,
) -> DataFrame:
    """Load rasters chunk by chunk so an interrupted load resumes without duplicates.

    About ``batch`` chunks are written at a time and then noted as loaded. A run that is
    stopped keeps all batches before; the next one reads and loads only the chunks not
    loaded yet. A repeated chunk replaces itself rather than appending twice. Each batch is
    attempted up to ``attempts`` times before the job fails; chunks with no valid pixel
    load nothing. The table holds the cells of every band with nodata as -9999 and each
    tile's footprint; its files are sorted by footprint, so their statistics serve as the
    index.
    """
    checkpoint_dir(spark)
    f = read_table(spark, root, "raster_files")
    path = output_dir(spark, f"tables/{table}", root)

    def load(chunks: DataFrame) -> None:
        blocks = blocks_under(read_table(spark, root, "depth_blocks"), f, chunks)
        cut = block_tiles(blocks, f, tile, chunk=chunk).join(chunks, ["file_id", "chunk_id"], "left_semi")
        tiles = banded(cut, ["file_id", "chunk_id", "tx", "ty"])
        write_dataset(with_chunk_footprints(tiles, f, chunk, tile), path, ["file_id", "chunk_id"], dynamic=True, sort_by=["ymin", "xmin"])

    run_in_batches(plan_chunks(spark, root, chunk), f"{path}_finished", ["file_id", "chunk_id"], load, batch, attempts)
    back = spark.read.schema("file_id bigint, chunk_id bigint, tx bigint, ty bigint, n_valid int").parquet(path)
    return back.select("file_id", "chunk_id", "tx", "ty", "n_valid")


def blocks_under(blocks: DataFrame, files: DataFrame, chunks: DataFrame) -> DataFrame:
    """The ``blocks`` of the pixel columns that ``chunks`` (``file_id, col_off, w``) cover in each file."""
    span = chunks.groupBy("file_id").agg(F.min("col_off").alias("left"), F.max(F.col("col_off") + F.col("w")).alias("right"))
    ends = span.agg(F.min("file_id"), F.max("file_id")).first()
    span = span.join(files.select("file_id", "block_size"), "file_id")
    size = F.col("block_size")
    # The range of files prunes the scan by the statistics of its row groups.
    near = blocks.where(F.col("file_id").between(*ends)).join(span, "file_id")
    return near.where((F.col("bx") * size < F.col("right")) & ((F.col("bx") + 1) * size > F.col("left"))).select(blocks.columns)


def with_chunk_footprints(tiles: DataFrame, files: DataFrame, chunk: int, tile: int) -> DataFrame:
    """``tiles`` cut inside chunks, with the map extent of each, clipped to chunk and raster."""
    g = files.select("file_id", "srid", "x0", "y0", "res_x", "res_y", "width", "height")
    rows = F.ceil(F.col("height") / chunk)
    left, top = F.floor(F.col("chunk_id") / rows) * chunk, F.pmod(F.col("chunk_id"), rows) * chunk
    right = F.least(left + F.least((F.col("tx") + 1) * tile, F.lit(chunk)), F.col("width"))
    bottom = F.least(top + F.least((F.col("ty") + 1) * tile, F.lit(chunk)), F.col("height"))
    return tiles.join(g, "file_id").select(
        *tiles.columns,
        "srid",
        (F.col("x0") + (left + F.col("tx") * tile) * F.col("res_x")).alias("xmin"),
        (F.col("y0") - bottom * F.col("res_y")).alias("ymin"),
        (F.col("x0") + right * F.col("res_x")).alias("xmax"),
        (F.col("y0") - (top + F.col("ty") * tile) * F.col("res_y")).alias("ymax"),
    )


def resolved_targets(spark: SparkSession, root: str, default_table: str) -> DataFrame:
    """Targets with each unset setting taken from the shared row (the row with no ``env``)."""
    t = read_table(spark, root, "publish_targets")
    shared = t.where(F.col("env").isNull()).limit(1).collect()
    base = shared[0].asDict() if shared else {}
    settings = ["host", "port", "dbname", "db_user", "schema_name", "srid", "tile_size"]
    cols = [F.coalesce(F.col(c), F.lit(base.get(c)).cast(t.schema[c].dataType)).alias(c) for c in settings]
    table = F.coalesce(F.col("table_name"), F.lit(base.get("table_name")), F.lit(default_table)).alias("table_name")
    return t.where(F.col("env").isNotNull()).select("env", *cols, table)


def publish_to_targets(spark: SparkSession, root: str, file_id: int | None = None, default_table: str = "depth_mosaic_5m") -> DataFrame:
    """Load one raster into every configured target and report each outcome.

    Targets are resolved against the shared settings; the blocks are read once
    and cached for all targets. A target whose load fails is reported ``failed``
    and the others still run. Credentials come only from the environment variable
    ``FLOODKIT_DB_PASSWORD_<ENV>``; no credential is ever written to the output.
    By default the raster with the smallest ``file_id`` is published.
    """
    checkpoint_dir(spark)
    f = read_table(spark, root, "raster_files")
    if file_id is None:
        file_id = f.agg(F.min("file_id")).first()[0]
    f = f.where(F.col("file_id") == file_id)
    blocks = read_table(spark, root, "depth_blocks").where(F.col("file_id") == file_id).persist()
    targets = resolved_targets(spark, root, default_table).collect()
    out = []
    for t in targets:
        w, h = (int(v) for v in str(t["tile_size"]).lower().split("x"))
        status = "loaded"
        n_tiles = 0
        try:
            rows = tile_rows(blocks, f, w, h)
            if t["srid"] is not None:
                rows = rows.withColumn("srid", F.lit(int(t["srid"])))
            rows = rows.select("file_id", "tx", "ty", "srid", "n_valid", "xmin", "ymin", "xmax", "ymax", "bands", "cells")
            name = f"{t['env']}/{t['schema_name']}.{t['table_name']}"
            if spark.conf.get("floodkit.jdbc.publish", "false") == "true":
                url = f"jdbc:postgresql://{t['host']}:{t['port']}/{t['dbname']}"
                secret = os.environ.get(f"FLOODKIT_DB_PASSWORD_{str(t['env']).upper()}", "")
                rows.write.mode("overwrite").jdbc(url, f"{t['schema_name']}.{t['table_name']}", properties={"user": t["db_user"] or "", "password": secret})
                n_tiles = rows.count()
            else:
                path = output_dir(spark, f"published/{name}", root)
                rows.write.mode("overwrite").parquet(path)
                n_tiles = spark.read.parquet(path).count()
        except Exception as e:
            logging.getLogger(__name__).warning("loading target %s failed: %s", t["env"], e)
            status = "failed"
        out.append((t["env"], t["host"], t["port"], t["dbname"], t["db_user"], t["schema_name"], t["table_name"], t["srid"], t["tile_size"], int(n_tiles), status))
    blocks.unpersist()
    schema = (
        "env string, host string, port int, dbname string, db_user string, schema_name string, "
        "table_name string, srid int, tile_size string, n_tiles bigint, status string"
    )
    return spark.createDataFrame(out, schema)

