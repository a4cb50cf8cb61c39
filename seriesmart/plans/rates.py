"""Jobs over landed response bodies: decoding, monthly rate series and body validation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmart.functions.parse import json_number, month_key, parse_dmy, plain_decimal, whole_number
from seriesmart.operators import quality
from seriesmart.operators.series import add_changes, pick_winner
from seriesmart.sources import payloads as pl
from seriesmart.sources.landed import Landing
from seriesmart.sources.store import Lake

INDEX_YEARS = (2010, 2025)
PANEL_YEARS = (2000, 2025)


def decode_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily rows of every record-array body (no deduplication)."""
    return pl.decode_daily_series(Landing(spark, data_dir).payloads).select(
        "payload_id", "series_id", "pos", "date", "value"
    )


def decode_period_map(
    spark: SparkSession, data_dir: str, start_year: int = INDEX_YEARS[0], end_year: int = INDEX_YEARS[1]
) -> DataFrame:
    """Monthly rows of every period-map body within an inclusive year range."""
    return pl.decode_period_map(Landing(spark, data_dir).payloads, start_year, end_year).select(
        "payload_id", "series_id", "month", "value"
    )


def decode_indicator_panel(
    spark: SparkSession, data_dir: str, start_year: int = PANEL_YEARS[0], end_year: int = PANEL_YEARS[1]
) -> DataFrame:
    """Yearly country rows of every envelope page within an inclusive year range."""
    return pl.decode_indicator_panel(Landing(spark, data_dir).payloads, start_year, end_year).select(
        "payload_id", "pos", "indicator_id", "country_id", "country", "year", "value"
    )


def monthly_levels(payloads: DataFrame, start_year: int | None, end_year: int | None, counted_only: bool) -> DataFrame:
    """One level per series and month from period maps: the earliest fetched payload
    holding the month wins (then the smallest payload_id)."""
    rows = pl.decode_period_map(payloads, start_year, end_year, counted_only, extra=("fetched_at",))
    return pick_winner(rows, ("series_id", "month"), ("fetched_at", "payload_id"), ("value",))


def index_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """series_id, month, level for 2010 to 2025 (a level may be NULL)."""
    levels = monthly_levels(Landing(spark, data_dir).payloads, *INDEX_YEARS, counted_only=False)
    return levels.withColumnRenamed("value", "level")


def rates_from_levels(levels: DataFrame) -> DataFrame:
    """Row-counted MoM and YoY of monthly levels; NULL levels are not filled."""
    return add_changes(levels, ("series_id",), "level").select("series_id", "month", "level", "mom", "yoy")


def index_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly index series from period maps, 2010 to 2025, with MoM and YoY.

    The year range is applied first, so 2010 has no YoY.
    """
    return rates_from_levels(index_levels(spark, data_dir))


def change_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index changes where a missing level is first filled with the latest earlier level."""
    levels = index_levels(spark, data_dir)
    return add_changes(levels, ("series_id",), "level", fill="forward").select(
        "series_id", "month", "level", "mom", "yoy"
    )


def trailing_rates_from(payloads: DataFrame) -> DataFrame:
    levels = monthly_levels(payloads, None, None, counted_only=True).withColumnRenamed("value", "rate")
    return add_changes(levels, ("series_id",), "rate").select(
        "series_id", "month", "rate", "mom", "yoy", month_key("month").alias("month_key")
    )


def trailing_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each monthly rate series over its whole history, bad entries dropped before changes."""
    return trailing_rates_from(Landing(spark, data_dir).payloads)


def period_entry_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Period-map entries that the monthly decoders skip or NULL, with the reason."""
    entries = pl.explode_period_map(Landing(spark, data_dir).payloads)
    reason = quality.period_reason(F.col("period"), F.col("raw_value"))
    return entries.select(
        "payload_id", "series_id", "period", F.col("raw_value").alias("value"), reason.alias("reason")
    ).where(F.col("reason").isNotNull())


def parse_bodies(payloads: DataFrame) -> DataFrame:
    """Add each body's parsed structure for its own shape: `_recs` (record array),
    `_serie` (counted period map) and `_env` (envelope records); the others stay NULL.

    Parsing happens once per body here; everything derived from it reads these columns,
    and Spark does not merge projections when that would repeat a costly expression.
    """
    shape = F.col("shape")
    return payloads.withColumns({
        "_recs": F.when(shape == "records", pl.record_array("body")),
        "_serie": F.when(shape == "period_map", pl.period_serie("body")),
        "_env": F.when(shape == "envelope", pl.envelope_records(pl.envelope_parts("body"))),
    })


def _shape_ok() -> Column:
    shape = F.col("shape")
    return (
        F.when(shape == "records", F.col("_recs").isNotNull())
        .when(shape == "period_map", F.col("_serie").isNotNull())
        .when(shape == "envelope", F.col("_env").isNotNull())
        .otherwise(F.lit(False))
    )


def _status(body: Column) -> Column:
    return (
        F.when(quality.is_blank(body), F.lit("empty"))
        .when(~pl.is_valid_json(body), F.lit("not_json"))
        .when(~_shape_ok(), F.lit("wrong_shape"))
        .otherwise(F.lit("ok"))
    )


def with_payload_status(payloads: DataFrame) -> DataFrame:
    """Add `status`: 'empty', 'not_json', 'wrong_shape' or 'ok' (see `classify_payloads`)."""
    return parse_bodies(payloads).withColumn("status", _status(F.col("body"))).drop("_recs", "_serie", "_env")


def classify_payloads(payloads: DataFrame) -> DataFrame:
    """Status, item counts and first landing of every payload.

    status: 'empty', 'not_json', 'wrong_shape' or 'ok'. items / bad_items count array
    elements, map entries or element-1 records and those that decode to no row or a
    NULL value. duplicate_of names the earliest landed payload of the same request with an
    identical body. Bodies are compared by a SHA-256 digest, so only fixed-size keys
    are shuffled.
    """
    shape = F.col("shape")
    bad_recs = F.filter("_recs", lambda r: parse_dmy(r["data"]).isNull() | plain_decimal(r["valor"]).isNull())
    bad_serie = F.filter(F.map_entries("_serie"), lambda e: quality.period_reason(e["key"], e["value"]).isNotNull())
    bad_env = F.filter("_env", lambda r: whole_number(r["date"]).isNull() | json_number(r["value"]).isNull())
    items = (
        F.when(shape == "records", F.size("_recs"))
        .when(shape == "period_map", F.size(F.map_keys("_serie")))
        .when(shape == "envelope", F.size("_env"))
    )
    bad = (
        F.when(shape == "records", F.size(bad_recs))
        .when(shape == "period_map", F.size(bad_serie))
        .when(shape == "envelope", F.size(bad_env))
    )
    classified = parse_bodies(payloads).select(
        "payload_id", "series_id", "request_id", "shape", "fetched_at",
        _status(F.col("body")).alias("status"),
        items.cast("bigint").alias("items"),
        bad.cast("bigint").alias("bad_items"),
        F.sha2(F.col("body"), 256).alias("_digest"),
    )
    w = Window.partitionBy("request_id", "_digest")
    first = F.min_by("payload_id", F.struct("fetched_at", "payload_id")).over(w)
    return classified.select(
        "payload_id", "series_id", "shape", "status",
        F.when(F.col("status") == "ok", F.col("items")).alias("items"),
        F.when(F.col("status") == "ok", F.col("bad_items")).alias("bad_items"),
        F.when(first != F.col("payload_id"), first).alias("duplicate_of"),
    )


def payload_validation(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Classify every landed body; unusable ones go to the `payload_quarantine` table."""
    lake = lake or Lake(spark)
    land = Landing(spark, data_dir)
    stored = lake.overwrite(classify_payloads(land.payloads), "payload_validation")
    quarantine = stored.where(F.col("status") != "ok").join(
        land.payloads.select("payload_id", "request_id", "fetched_at", "body"), "payload_id"
    )
    lake.overwrite(quarantine, "payload_quarantine")
    return stored
