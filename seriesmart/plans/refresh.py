"""Layered refresh: Bronze, Silver and Gold tables, each built from the stored layer below.

Every table is fully replaced. A complete version of a table is logged with an id of the
inputs it was built from. A resumed run over the same inputs keeps the tables logged with
their id and rebuilds the rest, so a table that a stopped run left half written, or built
from older data, is rebuilt, and the end state equals a clean run.
Reading each layer back from storage also cuts the lineage between layers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.operators import mart as mart_ops
from seriesmart.operators import panel as panel_ops
from seriesmart.operators.series import daily_to_monthly
from seriesmart.plans.daily import clean_daily
from seriesmart.plans.rates import index_levels, rates_from_levels
from seriesmart.sources.landed import LANDED_SCHEMAS, Landing, landed_path
from seriesmart.sources.store import Lake

LAYER_TABLES = (
    "bronze_daily",
    "bronze_monthly",
    "bronze_panel",
    "silver_monthly",
    "silver_rates",
    "silver_panel",
    "gold_mart",
)
DAILY_WINDOW = ("2010-01-01", "2025-12-31")
PANEL_INDICATOR = "GOV.TXR.PCT"
PANEL_YEARS = (2000, 2025)
INPUTS = ("daily_obs", "payloads", "panel_obs", "series_catalog")


def input_fingerprint(spark: SparkSession, data_dir: str) -> str:
    """An id for a refresh of these inputs: the job's parameters and every input file's name,
    size and time of change, summed up in Spark."""
    parts = [*DAILY_WINDOW, PANEL_INDICATOR, *map(str, PANEL_YEARS)]
    for name in INPUTS:
        file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
        files = spark.read.schema(LANDED_SCHEMAS[name]).parquet(landed_path(data_dir, name)).select(file.alias("f"))
        parts.append(str(files.distinct().agg(F.sum(F.col("f").cast("decimal(38,0)"))).first()[0]))
    return hashlib.sha1("|".join(parts).encode()).hexdigest()[:16]


def layer_builders(spark: SparkSession, data_dir: str, lake: Lake) -> dict[str, Callable[[], DataFrame]]:
    land = Landing(spark, data_dir)

    def bronze_panel() -> DataFrame:
        rows = panel_ops.clean_panel_rows(land.panel_obs).drop("fetched_at")
        return rows.where(
            (F.col("indicator_id") == PANEL_INDICATOR) & F.col("year").between(*PANEL_YEARS)
        )

    def silver_panel() -> DataFrame:
        typed = lake.read("bronze_panel").where(F.col("country_id").isNotNull() & F.col("year").isNotNull())
        return panel_ops.sort_panel(typed)

    return {
        "bronze_daily": lambda: clean_daily(spark, data_dir, *DAILY_WINDOW),
        "bronze_monthly": lambda: index_levels(spark, data_dir),
        "bronze_panel": bronze_panel,
        "silver_monthly": lambda: daily_to_monthly(lake.read("bronze_daily")).select(
            "series_id", "month", "avg", "mom", "yoy"
        ),
        "silver_rates": lambda: rates_from_levels(lake.read("bronze_monthly")),
        "silver_panel": silver_panel,
        "gold_mart": lambda: mart_ops.feature_mart(
            mart_ops.mart_pairs(land.series_catalog, land.daily_obs),
            lake.read("silver_rates"),
            lake.read("silver_monthly"),
        ),
    }


def run_layers(
    spark: SparkSession,
    data_dir: str,
    lake: Lake | None = None,
    run_id: str | None = None,
    resume: bool = False,
    tables: tuple[str, ...] = LAYER_TABLES,
) -> DataFrame:
    """Build the layer tables in order and return the stored Gold mart.

    With `resume`, a table whose newest version is of `run_id` is kept as it is.
    """
    lake = lake or Lake(spark)
    run_id = run_id or input_fingerprint(spark, data_dir)
    builders = layer_builders(spark, data_dir, lake)
    for name in tables:
        version = lake.current(name) if resume else None
        if not version or version["run"] != run_id:
            lake.overwrite(builders[name](), name, run_id)
    return lake.read("gold_mart")


def layered_refresh(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Rebuild and overwrite all seven layer tables and return the Gold mart."""
    return run_layers(spark, data_dir, lake)


def resume_layered_refresh(
    spark: SparkSession, data_dir: str, lake: Lake | None = None, run_id: str | None = None
) -> DataFrame:
    """Finish a stopped refresh of the same inputs: reuse the tables it completed, build
    only the missing or partial ones, and return the Gold mart."""
    return run_layers(spark, data_dir, lake, run_id, resume=True)
