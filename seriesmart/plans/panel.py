"""Jobs over landed yearly panels: cleaning, snapshots, comparisons and page checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.functions.parse import whole_number
from seriesmart.operators import panel as ops
from seriesmart.operators import quality
from seriesmart.operators.series import pick_winner
from seriesmart.sources import payloads as pl
from seriesmart.sources.landed import Landing
from seriesmart.sources.store import Lake

PANEL_YEARS = (2000, 2025)


def clean_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed yearly rows of every landed panel record, sorted by indicator, country, year."""
    rows = ops.clean_panel_rows(Landing(spark, data_dir).panel_obs).drop("fetched_at")
    return ops.sort_panel(rows)


def snapshot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current panel (not stored): landed records and envelope pages, latest fetch wins."""
    land = Landing(spark, data_dir)
    decoded = pl.decode_indicator_panel(land.payloads, *PANEL_YEARS, extra=("fetched_at",))
    return ops.panel_snapshot(ops.clean_panel_rows(land.panel_obs), decoded)


def panel_snapshot(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Overwrite the stored `panel_snapshot` table and return it."""
    lake = lake or Lake(spark)
    return lake.overwrite(snapshot_rows(spark, data_dir), "panel_snapshot")


def panel_latest_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.panel_latest_value(snapshot_rows(spark, data_dir))


def panel_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.panel_changes(snapshot_rows(spark, data_dir))


def panel_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return ops.panel_region_summary(snapshot_rows(spark, data_dir), land.countries)


def emerging_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    rows = ops.emerging_panel(snapshot_rows(spark, data_dir), land.countries, *PANEL_YEARS)
    return ops.sort_panel(rows)


def emerging_peer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each emerging economy's rank and distance from the median among its peers, year by year."""
    land = Landing(spark, data_dir)
    return ops.peer_comparison(ops.emerging_panel(snapshot_rows(spark, data_dir), land.countries, *PANEL_YEARS))


def panel_quarantine(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Landed panel records that cleaning drops or NULLs, with the reason; stored as
    `panel_quarantine`."""
    lake = lake or Lake(spark)
    obs = Landing(spark, data_dir).panel_obs.dropDuplicates(["request_id", "page", "pos"])
    reason = quality.panel_reason(F.col("country_id"), F.col("date"), F.col("value"))
    rows = obs.select(
        "request_id", "page", "pos", "indicator_id", "country_id", "date", "value", reason.alias("reason")
    ).where(F.col("reason").isNotNull())
    return lake.overwrite(rows, "panel_quarantine")


def panel_page_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every paged envelope request landed all its declared pages and records."""
    env = Landing(spark, data_dir).payloads.where(F.col("shape") == "envelope").select(
        "payload_id", "request_id", "series_id", "fetched_at", pl.envelope_parts("body").alias("parts")
    )
    pages = env.select(
        "payload_id", "request_id", "series_id", "fetched_at",
        pl.envelope_meta("parts").alias("meta"),
        F.json_array_length(F.get("parts", 1)).alias("n_records"),
    ).select(
        "payload_id", "request_id", "series_id", "fetched_at", "n_records",
        whole_number(F.col("meta.page")).alias("page"),
        whole_number(F.col("meta.pages")).alias("pages"),
        whole_number(F.col("meta.total")).alias("total"),
        (F.col("meta").isNotNull() & F.col("n_records").isNotNull()).alias("usable"),
    )
    # Unusable bodies are kept out by the winner condition rather than a filter, which
    # Catalyst would push below the projection and so decode every body's JSON twice.
    distinct_pages = pick_winner(
        pages, ("request_id", "page"), ("fetched_at", "payload_id"),
        ("series_id", "n_records", "pages", "total"),
        only=F.col("usable"),
    )
    out = distinct_pages.groupBy("request_id").agg(
        F.min("series_id").alias("series_id"),
        F.max("pages").alias("pages_declared"),
        F.count(F.lit(1)).alias("pages_landed"),
        F.max("total").alias("records_declared"),
        F.sum("n_records").alias("records_landed"),
    )
    complete = (F.col("pages_landed") == F.col("pages_declared")) & (
        F.col("records_landed") == F.col("records_declared")
    )
    return out.select(
        "request_id", "series_id",
        F.col("pages_declared").cast("bigint"), F.col("pages_landed").cast("bigint"),
        F.col("records_declared").cast("bigint"), F.col("records_landed").cast("bigint"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator and year: how many known countries report a value, out of all known
    countries, so thin years are spotted before regions are compared. Codes that are not
    countries (aggregates) do not count."""
    land = Landing(spark, data_dir)
    countries = land.countries.select("country_id").distinct()
    known = countries.count()
    rows = snapshot_rows(spark, data_dir).join(F.broadcast(countries), "country_id")
    out = rows.groupBy("indicator_id", "year").agg(
        F.count("value").alias("reporting"),
    )
    return out.select(
        "indicator_id", "year", "reporting",
        F.lit(known).cast("bigint").alias("countries"),
        (F.col("reporting") / F.lit(known)).alias("coverage"),
    )
