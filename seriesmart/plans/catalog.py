"""Jobs over the series catalogue: duplicate registrations and pre-planning checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmart.functions.parse import normalized_code
from seriesmart.operators.mart import mart_pairs
from seriesmart.sources.landed import Landing


def canonical_ids(catalog: DataFrame) -> DataFrame:
    """series_id, canonical_id, members: codes match without white space and case; the
    canonical id is the smallest active id of the group, else the smallest id."""
    w = Window.partitionBy(normalized_code("code"))
    canonical = F.coalesce(F.min(F.when(F.col("active"), F.col("series_id"))).over(w), F.min("series_id").over(w))
    return catalog.select(
        "series_id", canonical.alias("canonical_id"), F.count(F.lit(1)).over(w).alias("members")
    )


def catalog_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_ids(Landing(spark, data_dir).series_catalog)


def mart_pairs_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart's pairs with both series replaced by their canonical ones, and how many registered
    pairs each stands for. Targets that the catalogue lacks keep their id."""
    land = Landing(spark, data_dir)
    ids = canonical_ids(land.series_catalog)
    pairs = mart_pairs(land.series_catalog, land.daily_obs)
    for side in ("target_id", "driver_id"):
        known = ids.select(F.col("series_id").alias(side), "canonical_id")
        pairs = pairs.join(known, side, "left").withColumn(side, F.coalesce("canonical_id", side)).drop("canonical_id")
    return pairs.groupBy("target_id", "driver_id").agg(F.count(F.lit(1)).alias("registrations"))


def catalog_issues(catalog: DataFrame, countries: DataFrame) -> DataFrame:
    """One row per catalogue row and issue; flagged rows are reported, never removed."""
    known = F.broadcast(countries.select("country_id").distinct().withColumn("_known", F.lit(True)))
    monthly = catalog.where(F.col("frequency") == "M").select(
        F.col("series_id").alias("target_id"), F.lit(True).alias("_target_ok")
    ).distinct()
    dup = F.count(F.lit(1)).over(Window.partitionBy(normalized_code("code")))
    rows = (
        catalog.select("series_id", "start_year", "end_year", "country_id", "target_id", dup.alias("_dups"))
        .join(known, "country_id", "left")
        .join(monthly, "target_id", "left")
    )
    issues = F.array(
        F.when(F.col("start_year").isNull(), F.lit("missing_start")),
        F.when(F.col("end_year").isNull(), F.lit("open_range")),
        F.when(F.col("start_year") > F.col("end_year"), F.lit("reversed_range")),
        F.when(F.col("_dups") > 1, F.lit("duplicate_code")),
        F.when(F.col("country_id").isNotNull() & F.col("_known").isNull(), F.lit("unknown_country")),
        F.when(F.col("target_id").isNotNull() & F.col("_target_ok").isNull(), F.lit("bad_target")),
    )
    return rows.select("series_id", F.explode(issues).alias("issue")).where(F.col("issue").isNotNull())


def catalog_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    land = Landing(spark, data_dir)
    return catalog_issues(land.series_catalog, land.countries)
