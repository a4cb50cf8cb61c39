"""Yearly country panels: cleaning, snapshots and comparisons.

A panel row is keyed by (indicator_id, country_id, year). Country lists are a bounded
reference table (a few hundred countries at most), so joins to `countries` are
broadcast; every other step is a hash aggregation or a window per (indicator, country),
whose rows are bounded by the number of years.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.functions.parse import plain_decimal, strip_ws, whole_number
from seriesmart.operators.series import pct_change, pick_winner

PANEL_KEYS = ("indicator_id", "country_id", "year")
EMERGING_GROUPS = ("low", "lower middle", "upper middle")


def clean_panel_rows(panel_obs: DataFrame) -> DataFrame:
    """Typed yearly rows of landed panel records; copies and NULL values are kept.

    Drops records without a country id or whose date is not a whole number. Ids and
    names are kept exactly as sent.
    """
    return panel_obs.select(
        "request_id", "page", "pos", "indicator_id", "country_id", "country",
        whole_number("date").alias("year"),
        plain_decimal("value").alias("value"),
        "fetched_at",
    ).where(F.col("country_id").isNotNull() & F.col("year").isNotNull())


def sort_panel(df: DataFrame) -> DataFrame:
    return df.orderBy("indicator_id", "country_id", "year")


def panel_snapshot(clean_rows: DataFrame, decoded_rows: DataFrame) -> DataFrame:
    """One current value per (indicator, country, year): the latest fetch wins.

    clean_rows: clean_panel_rows output. decoded_rows: envelope rows with payload_id,
    page, pos, indicator_id, country_id, year, value, fetched_at. Country ids are trimmed
    and upper-cased. Ties on fetch time go to the landed row, then the larger request or
    payload id, then page, then pos. A later NULL replaces an earlier number.
    """
    landed = clean_rows.select(
        "indicator_id", F.upper(strip_ws("country_id")).alias("country_id"),
        F.col("year").cast("bigint").alias("year"), "value", "fetched_at",
        F.lit(1).alias("_landed"), F.col("request_id").alias("_id"), "page", "pos",
    )
    decoded = decoded_rows.select(
        "indicator_id", F.upper(strip_ws("country_id")).alias("country_id"),
        F.col("year").cast("bigint").alias("year"), "value", "fetched_at",
        F.lit(0).alias("_landed"), F.col("payload_id").alias("_id"), "page", "pos",
    )
    return pick_winner(
        landed.unionByName(decoded),
        PANEL_KEYS,
        ("fetched_at", "_landed", "_id", "page", "pos"),
        ("value", "fetched_at"),
        latest=True,
    )


def panel_changes(snapshot: DataFrame) -> DataFrame:
    """Year-over-year change in points and relative terms, counted in rows."""
    w = Window.partitionBy("indicator_id", "country_id").orderBy("year")
    prev_year, prev_value = F.lag("year").over(w), F.lag("value").over(w)
    out = snapshot.select("indicator_id", "country_id", "year", "value",
                          prev_year.alias("prev_year"), prev_value.alias("prev_value"))
    return out.select(
        "*",
        (F.col("value") - F.col("prev_value")).alias("change_points"),
        pct_change(F.col("value"), F.col("prev_value")).alias("change_rel"),
    )


def panel_latest_value(snapshot: DataFrame) -> DataFrame:
    """Latest year with a reported value per (indicator, country), with that value."""
    reported = snapshot.where(F.col("value").isNotNull())
    return pick_winner(reported, ("indicator_id", "country_id"), ("year",), ("year", "value"), latest=True)


def panel_region_summary(snapshot: DataFrame, countries: DataFrame) -> DataFrame:
    """Per indicator, region and year: reporting countries and mean, min and max value."""
    joined = snapshot.join(F.broadcast(countries.select("country_id", "region")), "country_id")
    return joined.groupBy("indicator_id", "region", "year").agg(
        F.count("value").alias("reporting"),
        F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )


def emerging_panel(
    snapshot: DataFrame, countries: DataFrame, start_year: int = 2000, end_year: int = 2025
) -> DataFrame:
    """Snapshot rows of countries outside the high income group, with names and regions."""
    emerging = countries.where(F.col("income_group").isin(*EMERGING_GROUPS)).select(
        "country_id", "name", "region"
    )
    rows = snapshot.where(F.col("year").between(start_year, end_year)).join(
        F.broadcast(emerging), "country_id"
    )
    return rows.select("indicator_id", "country_id", "name", "region", "year", "value")


def peer_comparison(panel: DataFrame) -> DataFrame:
    """Each reported value among all of the same indicator and year: number of peers, rank from
    the largest (equal values share one), the peers' median and the distance from it."""
    peers = Window.partitionBy("indicator_id", "year")
    return panel.where(F.col("value").isNotNull()).select(
        "indicator_id", "country_id", F.col("year").cast("bigint").alias("year"), "name", "value",
        F.count("value").over(peers).alias("peers"),
        F.rank().over(peers.orderBy(F.desc("value"))).cast("bigint").alias("rank"),
        F.median("value").over(peers).alias("median"),
    ).withColumn("gap", F.col("value") - F.col("median"))
