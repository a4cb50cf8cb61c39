"""Shards of nearly equal size by sampled splitters.

A size-weighted sample of keys gives quantile boundaries; rows are partitioned into the
ranges between them, and a range that holds more rows than planned (one key may hold a
third of all rows) is subdivided by a hash of the row's id. Exact sizes per range then
turn into offsets, so a row's shard follows from the bytes before it: every shard is off
the mean by less than the largest row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesmart.llm.tables import stored

RANGES = 128
SAMPLES = 8192
ROWS_PER_PART = 1_000_000


def weighted_splitters(rows: DataFrame, key: str, size: str, tie: str, ranges: int = RANGES) -> list[int]:
    """At most `ranges - 1` boundaries that cut the keys into ranges of nearly equal size.

    About SAMPLES keys are drawn, each with a chance in proportion to its size, by a hash of
    `tie`: a repeated task draws the same ones.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    if not total:
        return []
    chance = F.col(size) * F.lit(SAMPLES / float(total))
    luck = F.pmod(F.xxhash64(F.lit(17), tie), F.lit(1 << 30)) / float(1 << 30)
    weight = F.greatest(F.col(size).cast("double"), F.lit(total / SAMPLES))
    sample = sorted(tuple(r) for r in rows.where(luck < chance).select(key, weight).collect())
    step, seen, bounds = sum(w for _, w in sample) / ranges, 0.0, []
    for value, weight_ in sample:
        seen += weight_
        if seen >= step * (len(bounds) + 1) and (not bounds or value > bounds[-1]):
            bounds.append(value)
    return bounds[: ranges - 1]


def range_of(key: Column, bounds: list[int], first: int = 0) -> Column:
    """Number of boundaries that are below `key`, as a balanced tree of comparisons."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    return F.when(key <= F.lit(bounds[mid]), range_of(key, bounds[:mid], first)).otherwise(
        range_of(key, bounds[mid + 1:], first + mid + 1))


def shard_by_size(rows: DataFrame, key: str, size: str, tie: str, shards: int) -> DataFrame:
    """Add `shard` (int, from 0) and `slot` (bigint, gapless from 0 in each shard).

    `key` is a bigint to range-partition by (null sorts first), `size` a positive bigint and
    `tie` a column that tells rows of one key apart. Pass narrow rows: they are written once
    to the shared folder. An empty table gives no rows; fully equal rows get slots in any order.
    """
    rows = stored(rows, "shard-rows")
    bounds = weighted_splitters(rows, key, size, tie)
    ranged = rows.withColumn("_range", F.coalesce(range_of(F.col(key), bounds), F.lit(0)))
    counts = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    plan = {r["_range"]: r["_n"] for r in counts.collect()}
    planned = min(ROWS_PER_PART, max(1, sum(plan.values()) // RANGES))
    parts = {r: -(-n // planned) for r, n in plan.items() if n > 2 * planned}
    split = F.lit(1)
    if parts:
        sizes = F.create_map(*(F.lit(x) for pair in parts.items() for x in pair))
        split = F.coalesce(sizes[F.col("_range")], F.lit(1))
    ranged = ranged.withColumn("_part", F.pmod(F.xxhash64(F.lit(5), tie), split).cast("int"))

    unit = ["_range", "_part"]
    before = Window.orderBy(*unit).rowsBetween(Window.unboundedPreceding, -1)
    # One row per unit, which holds up to a million rows: small enough for one ordered pass.
    units = stored(
        ranged.groupBy(*unit).agg(F.sum(size).alias("_b"), F.count("*").alias("_r")).select(
            *unit, F.coalesce(F.sum("_b").over(before), F.lit(0)).alias("_bytes_before"),
            F.coalesce(F.sum("_r").over(before), F.lit(0)).alias("_rows_before"),
            F.col("_b").alias("_bytes"),
        ),
        "shard-units",
    )
    total = units.agg(F.max(F.col("_bytes_before") + F.col("_bytes"))).first()[0] or 1
    inside = Window.partitionBy(*unit).orderBy(key, tie).rowsBetween(Window.unboundedPreceding, 0)

    def placed(part: DataFrame, *more: str) -> DataFrame:
        middle = F.col("_bytes_before") + F.sum(size).over(inside) - F.col(size) / 2
        return part.join(units, unit).select(
            *(F.col(f"`{c}`") for c in rows.columns), *more,
            F.least(F.floor(middle * shards / F.lit(total)), F.lit(shards - 1)).cast("int").alias("shard"),
            (F.col("_rows_before") + F.count("*").over(inside) - 1).alias("_place"),
        )

    # A shard's first slot is the number of rows before it. The shard's first byte lies in
    # one known unit, so only those few units are looked at.
    share = F.lit(total / shards)
    edge = F.explode(F.filter(F.sequence(F.lit(1), F.lit(max(1, shards - 1))), lambda s: (
        F.col("_bytes_before") <= s * share) & (s * share < F.col("_bytes_before") + F.col("_bytes"))))
    edges = units.select(*unit, "_rows_before", edge.alias("_edge"))
    crossed = placed(ranged.join(edges.select(*unit).distinct(), unit, "left_semi"), *unit)
    firsts = {0: 0} | {r["_edge"]: r["first"] for r in crossed.join(edges, unit).groupBy("_edge").agg(
        (F.min("_rows_before") + F.count_if(F.col("shard") < F.col("_edge"))).alias("first")).collect()}
    first = F.create_map(*(F.lit(x) for pair in firsts.items() for x in pair))
    return placed(ranged).withColumn("slot", (F.col("_place") - first[F.col("shard")]).cast("long")).drop("_place")
