"""Jobs over landed daily records: merging, resampling, revisions, profiles and checks.

Each job takes the Spark session and the folder holding the landed tables and returns
a lazy DataFrame; jobs that keep a stored table write it first and return a scan of it.
All raw-record work is hash aggregation keyed by (series, date) or (request, pos), which
combines map-side, so a series holding a third of all records still spreads over many
tasks; windows only run over per-series monthly rows or per-response records.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesmart.functions.parse import month_floor, parse_dmy, plain_decimal
from seriesmart.operators import quality
from seriesmart.operators.clean import date_in_range, union_chunks
from seriesmart.operators.series import (
    EARLIEST_ORDER,
    add_changes,
    daily_to_monthly as to_monthly,
    fill_month_gaps,
    is_valid_record,
    merge_earliest_valid,
    month_gaps,
    parse_daily_records,
    pct_change,
    pick_winner,
)
from seriesmart.sources.landed import Landing
from seriesmart.sources.payloads import decode_daily_series as decode_records
from seriesmart.sources.store import KeyedTable, Lake, new_run_dir, series_bucket, table_buckets

def clean_daily(spark: SparkSession, data_dir: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """The clean daily series: series_id, date, value (earliest landed valid record wins).

    `start` / `end` restrict dates (inclusive ISO strings). The range is applied inside
    the merge, next to the validity check: as a filter on the parsed date, Catalyst would
    push it below the parsing projection and parse every date twice.
    """
    within = date_in_range("date", start, end) if start or end else None
    return merge_earliest_valid(Landing(spark, data_dir).daily_obs, within=within)


def merge_chunked_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean daily series per series from all overlapping landed response chunks."""
    return clean_daily(spark, data_dir)


def series_as_of(spark: SparkSession, data_dir: str, cutoff: str = "2026-01-01 00:00:00") -> DataFrame:
    """Every daily series as known at `cutoff`: only records fetched by then take part.

    The cutoff compares the raw `fetched_at` column, so it is pushed into the Parquet scan.
    """
    obs = Landing(spark, data_dir).daily_obs.where(
        F.col("fetched_at") <= F.lit(cutoff).cast("timestamp_ntz")
    )
    return merge_earliest_valid(obs, ("value", "fetched_at"))


def daily_to_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month means of every clean daily series with row-counted MoM and YoY."""
    return to_monthly(clean_daily(spark, data_dir)).select("series_id", "month", "avg", "mom", "yoy")


def change_calendar_aligned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means with changes against the calendar month before and a year before."""
    monthly = to_monthly(clean_daily(spark, data_dir)).select("series_id", "month", "avg")
    return add_changes(monthly, ("series_id",), "avg", align="calendar").select(
        "series_id", "month", "avg", "mom", "yoy"
    )


def monthly_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar months with no value inside each clean daily series."""
    months = clean_daily(spark, data_dir).select("series_id", month_floor("date").alias("month")).distinct()
    return month_gaps(months)


def monthly_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly means with calendar gaps kept as empty rows, and changes counted both in rows and in
    calendar months."""
    monthly = to_monthly(clean_daily(spark, data_dir))
    both = add_changes(monthly, value="avg", mom="mom_calendar", yoy="yoy_calendar", align="calendar")
    return fill_month_gaps(both)


def series_latest_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest clean observation of every series, the one before it and the change.

    `row_number() <= 2` per series is planned as a window group limit, which keeps only
    each task's top two rows per series before the shuffle.
    """
    daily = clean_daily(spark, data_dir)
    w = Window.partitionBy("series_id").orderBy(F.col("date").desc())
    top2 = daily.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 2)
    out = top2.groupBy("series_id").agg(
        F.max(F.when(F.col("_rn") == 1, F.col("date"))).alias("last_date"),
        F.max(F.when(F.col("_rn") == 1, F.col("value"))).alias("last_value"),
        F.max(F.when(F.col("_rn") == 2, F.col("date"))).alias("prev_date"),
        F.max(F.when(F.col("_rn") == 2, F.col("value"))).alias("prev_value"),
    )
    return out.withColumn("change", pct_change(F.col("last_value"), F.col("prev_value")))


def revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (series, date) whose valid value changed between landed fetches."""
    parsed = parse_daily_records(Landing(spark, data_dir).daily_obs)
    # Invalid records take part in no aggregate (NULL ordering and value), rather than
    # being filtered first, so each record's date and value are parsed once.
    ok = is_valid_record()
    order = F.when(ok, F.struct(*EARLIEST_ORDER))
    # The distinct values of one date are few (one per revision), so collecting them is
    # bounded; it avoids the two-level rewrite of a distinct count (one shuffle, not two).
    rev = parsed.groupBy("series_id", "date").agg(
        F.min_by(F.struct("value", "fetched_at"), order).alias("first"),
        F.max_by(F.struct("value", "fetched_at"), order).alias("last"),
        F.size(F.collect_set(F.when(ok, F.col("value")))).cast("bigint").alias("versions"),
    ).where(F.col("versions") >= 2)
    return rev.select(
        "series_id", "date",
        F.col("first.value").alias("first_value"),
        F.col("last.value").alias("last_value"),
        "versions",
        F.col("first.fetched_at").alias("first_fetched_at"),
        F.col("last.fetched_at").alias("last_fetched_at"),
        pct_change(F.col("last.value"), F.col("first.value")).alias("change"),
    )


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where revisions cluster: per series and month, how many dates were revised and the
    mean and largest absolute relative change from first to latest value."""
    rev = revision_report(spark, data_dir)
    return rev.groupBy("series_id", month_floor("date").alias("month")).agg(
        F.count(F.lit(1)).alias("revised_dates"),
        F.avg(F.abs("change")).alias("mean_abs_change"),
        F.max(F.abs("change")).alias("max_abs_change"),
    )


def series_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed volume, copies, bad dates and values, clean span and revised dates per series.

    One scan and one parse: records are counted by (series, request, pos), then one
    grouping-sets aggregation reduces them both per (series, request) and per (series,
    date), and a last aggregation folds both sets into series totals. Every step is a
    hash aggregation by request or date, so no series is gathered in one task.
    """
    obs = Landing(spark, data_dir).daily_obs
    # Copies are exact, so any of them gives the date and value. Most records have no copy, so they
    # are dealt out before they are counted: counting in the scan would hold a whole file's records.
    parsed = parse_daily_records(obs).repartition("request_id", "pos")
    records = parsed.groupBy("series_id", "request_id", "pos").agg(
        F.count(F.lit(1)).alias("copies"), F.min("date").alias("date"), F.min("value").alias("value"))
    # Invalid records count towards no date: conditions inside the aggregates, not a filter that
    # Catalyst would push below the parsing. A date is revised when its values differ at all, which
    # its lowest and highest value tell.
    valid_value = F.when(is_valid_record(), F.col("value"))
    by_set = records.groupingSets(
        [["series_id", "request_id"], ["series_id", "date"]], "series_id", "request_id", "date"
    ).agg(
        F.grouping("request_id").alias("per_date"),
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("date").isNull(), 1)).alias("bad_dates"),
        F.count(F.when(F.col("date").isNotNull() & F.col("value").isNull(), 1)).alias("bad_values"),
        F.min(valid_value).alias("lowest"),
        F.max(valid_value).alias("highest"),
    )
    # The set is told by grouping(), not by a NULL key, so no key value can be mistaken.
    request = F.col("per_date") == 0
    dated = (F.col("per_date") == 1) & F.col("lowest").isNotNull()
    out = by_set.groupBy("series_id").agg(
        F.sum(F.when(request, F.col("rows"))).alias("rows"),
        F.sum(F.when(request, F.col("records"))).alias("records"),
        F.count(F.when(request, 1)).alias("requests"),
        F.sum(F.when(request, F.col("bad_dates"))).alias("bad_dates"),
        F.sum(F.when(request, F.col("bad_values"))).alias("bad_values"),
        F.count(F.when(dated, 1)).alias("dates"),
        F.min(F.when(dated, F.col("date"))).alias("first_date"),
        F.max(F.when(dated, F.col("date"))).alias("last_date"),
        F.count(F.when(dated & (F.col("lowest") < F.col("highest")), 1)).alias("revised_dates"),
    )
    return out.select(
        "series_id",
        F.col("rows").cast("bigint"), F.col("records").cast("bigint"),
        F.col("requests").cast("bigint"),
        F.col("bad_dates").cast("bigint"), F.col("bad_values").cast("bigint"),
        F.col("dates").cast("bigint"),
        "first_date", "last_date",
        F.col("revised_dates").cast("bigint"),
    )


def approx_daily_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of each clean series per calendar year.

    `percentile_approx` keeps a bounded sketch per group and merges sketches across
    tasks, so rank error stays within n / accuracy with no group ever sorted whole.
    """
    daily = clean_daily(spark, data_dir)
    q = daily.groupBy("series_id", F.year("date").alias("year")).agg(
        F.count("value").alias("n"),
        F.percentile_approx("value", [0.5, 0.9], accuracy).alias("q"),
    )
    return q.select(
        "series_id", F.col("year").cast("int"), "n",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
    )


def approx_mom_distribution(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Cross-series 5th, 50th and 95th percentile of monthly change, per month."""
    monthly = to_monthly(clean_daily(spark, data_dir)).where(F.col("mom").isNotNull())
    q = monthly.groupBy("month").agg(
        F.count("mom").alias("n"),
        F.percentile_approx("mom", [0.05, 0.5, 0.95], accuracy).alias("q"),
    )
    return q.select(
        "month", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p95")
    )


def check_month_monotonic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that break month order within their landed response, in arrival order."""
    obs = Landing(spark, data_dir).daily_obs.dropDuplicates(["request_id", "pos"])
    months = obs.select(
        "request_id", "series_id", "pos", month_floor(parse_dmy("data")).alias("month")
    )
    return quality.month_order_violations(months, ("request_id",), "pos").select(
        "request_id", "series_id", "pos", "month", "prev_month"
    )


def daily_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean daily values more than 20% away from the median of their neighbours, and what the
    monthly mean is without them. The series themselves keep these values."""
    return quality.neighbour_outliers(clean_daily(spark, data_dir))


def daily_quarantine(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """Split landed records into typed accepted rows and a quarantine with reasons.

    Writes `daily_accepted` and `daily_quarantine` tables and returns the quarantine.
    """
    lake = lake or Lake(spark)
    # Records have few copies, so they are dealt out before these are dropped. Neighbours in a
    # response stay together, as they compress well, but only so many that a huge one is spread.
    obs = Landing(spark, data_dir).daily_obs.withColumn("stretch", F.floor(F.col("pos") / 256))
    records = obs.repartition("request_id", "stretch").dropDuplicates(["request_id", "stretch", "pos"])
    # Both tables are split from one copy on the executors' disks.
    classified = quality.classify_daily_records(records).withColumns(
        {"date": parse_dmy("data"), "value": plain_decimal("valor")}).persist(StorageLevel.DISK_ONLY)
    try:
        accepted = classified.where(F.col("reason").isNull()).select(
            "series_id", "request_id", "pos", "fetched_at", "date", "value")
        lake.overwrite(accepted, "daily_accepted")
        rejected = classified.where(F.col("reason").isNotNull()).select(
            "request_id", "pos", "series_id", "data", "valor", "fetched_at", "reason")
        return lake.overwrite(rejected, "daily_quarantine")
    finally:
        classified.unpersist()


def bronze_daily_all(spark: SparkSession, data_dir: str, lake: Lake | None = None) -> DataFrame:
    """One clean daily table from both landing formats: line-by-line records and
    record-array bodies; the earliest fetched valid value wins. Overwrites `bronze_daily_all`.
    """
    lake = lake or Lake(spark)
    land = Landing(spark, data_dir)
    from_records = parse_daily_records(land.daily_obs).select(
        "series_id", "date", "value", "fetched_at", "request_id", "pos", F.lit("records").alias("source"),
    )
    from_bodies = decode_records(land.payloads, extra=("request_id", "fetched_at"), keep_undated=True).select(
        "series_id", "date", "value", "fetched_at", "request_id", "pos", F.lit("payload").alias("source"),
    )
    merged = pick_winner(
        union_chunks([from_records, from_bodies], "_src"),
        ("series_id", "date"),
        ("fetched_at", "request_id", "pos", "_src"),
        ("value", "source"),
        only=is_valid_record(),
    )
    return lake.overwrite(merged, "bronze_daily_all")


def stale_series(
    spark: SparkSession, data_dir: str, as_of: str = "2025-12-31", max_days: int = 30
) -> DataFrame:
    """Active daily series whose clean data ends more than `max_days` before `as_of`, or
    that have no clean data at all."""
    land = Landing(spark, data_dir)
    last_obs = parse_daily_records(land.daily_obs).groupBy("series_id").agg(
        F.max(F.when(is_valid_record(), F.col("date"))).alias("d")
    )
    last_body = decode_records(land.payloads, keep_undated=True).groupBy("series_id").agg(
        F.max(F.when(is_valid_record(), F.col("date"))).alias("d")
    )
    last = last_obs.unionByName(last_body).groupBy("series_id").agg(F.max("d").alias("last_date"))
    series = land.series_catalog.where(F.col("active") & (F.col("shape") == "records")).select("series_id")
    days = F.datediff(F.lit(as_of).cast("date"), F.col("last_date"))
    return (
        series.join(last, "series_id", "left")
        .select("series_id", "last_date", days.cast("int").alias("days_behind"))
        .where(F.col("last_date").isNull() | (F.col("days_behind") > max_days))
    )


LATEST_KEYS = ("series_id", "date", "year", "bucket")


def _latest_reduce(df: DataFrame) -> DataFrame:
    """Associative reduction for the latest-value daily table (used for every batch). Rows without
    a fetch time are invalid records: they take part in nothing, and dates with no others go."""
    winner = F.struct("last_fetched_at", "last_request_id", "last_pos", "value")
    return df.groupBy(*LATEST_KEYS).agg(
        F.max(F.when(F.col("last_fetched_at").isNotNull(), winner)).alias("_w"),
        F.min("first_fetched_at").alias("first_fetched_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("seen_values")))).alias("seen_values"),
    ).where(F.col("_w").isNotNull()).select(
        *LATEST_KEYS, "_w.value", "_w.last_request_id", "_w.last_pos", "first_fetched_at", "_w.last_fetched_at", "seen_values")


LATEST_TABLE_SCHEMA = (
    "series_id bigint, date date, value double, last_request_id bigint, last_pos int, "
    "first_fetched_at timestamp_ntz, last_fetched_at timestamp_ntz, seen_values array<double>, "
    "year int, bucket int"
)


def upsert_latest(table: KeyedTable, obs_batch: DataFrame, buckets: int | None = None) -> None:
    """Apply one batch of landed daily records to a latest-value table.

    The most recently fetched valid value of each date replaces older ones (ties: larger
    request_id, then pos). The table also keeps the first and last fetch time and the set
    of distinct values seen, so the reduction is a max/min/set-union: applying batches in
    any grouping or order, or a batch twice, gives the same table.
    """
    n = table_buckets(table.spark, table.path, buckets)
    parsed = parse_daily_records(obs_batch).withColumns(
        {"year": F.year("date"), "bucket": series_bucket(n)}
    )
    # Records take the form of table rows, so that one reduction merges them with each other and
    # with the stored rows. Adding 0.0 makes -0.0 and 0.0 the same value.
    ok = is_valid_record()
    fetched = F.when(ok, F.col("fetched_at"))
    rows = parsed.select(
        *LATEST_KEYS, "value", F.col("request_id").alias("last_request_id"), F.col("pos").alias("last_pos"),
        fetched.alias("first_fetched_at"), fetched.alias("last_fetched_at"),
        F.when(ok, F.array(F.col("value") + F.lit(0.0))).alias("seen_values"))
    table.merge(rows, _latest_reduce, LATEST_KEYS)


def latest_table(spark: SparkSession, path: str) -> KeyedTable:
    """The latest-value daily table at `path`."""
    return KeyedTable(spark, path, LATEST_TABLE_SCHEMA, ("year", "bucket"))


def latest_values(rows: DataFrame) -> DataFrame:
    """Rows of the latest-value table, with the number of distinct values seen."""
    return rows.select(
        "series_id", "date", "value", "first_fetched_at", "last_fetched_at",
        F.size("seen_values").cast("bigint").alias("versions"),
    )


def daily_latest_merge(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Upsert all landed daily records into a stored latest-value daily table and return it.

    Without `path`, a new table folder is created under the checkpoint root for this run.
    """
    table = latest_table(spark, path or new_run_dir(spark, "daily_latest"))
    upsert_latest(table, Landing(spark, data_dir).daily_obs)
    return latest_values(table.read())


def daily_table_rollback(
    spark: SparkSession, data_dir: str, last_good: str = "2026-01-01 00:00:00", path: str | None = None
) -> DataFrame:
    """Undo a bad refresh of the latest-value table and return the table as it was before.

    Records fetched by `last_good` are merged first, all later ones as the refresh to undo. The
    table then goes back to the version between the two, and the files that only the undone
    version used are removed.
    """
    table = latest_table(spark, path or new_run_dir(spark, "daily_rollback"))
    obs, good = Landing(spark, data_dir).daily_obs, F.col("fetched_at") <= F.lit(last_good).cast("timestamp_ntz")
    upsert_latest(table, obs.where(good))
    version = table.version()
    upsert_latest(table, obs.where(~good))
    table.restore(version)
    table.remove_unused()
    return latest_values(table.read())


HISTORY_KEYS = ("series_id", "date", "fetched_at", "year", "bucket")
HISTORY_VALUES = ("value", "request_id", "pos")
HISTORY_TABLE_SCHEMA = (
    "series_id bigint, date date, fetched_at timestamp_ntz, value double, request_id bigint, pos int, year int, bucket int"
)


def history_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored history of daily values at `path`: what each fetch said of each date."""
    return KeyedTable(spark, path, HISTORY_TABLE_SCHEMA, ("year", "bucket"))


def add_to_history(table: KeyedTable, obs_batch: DataFrame, buckets: int | None = None) -> None:
    """Merge one batch of landed daily records into a stored history.

    Fetches that repeat a value are kept as well: a response that is loaded late can fall between
    two of them, and the value then returns with the second. So batches may come in any order.
    """
    n = table_buckets(table.spark, table.path, buckets)
    reduce = lambda rows, only=None: pick_winner(rows, HISTORY_KEYS, ("request_id", "pos"), HISTORY_VALUES, latest=True, only=only)
    parsed = parse_daily_records(obs_batch).withColumns({"year": F.year("date"), "bucket": series_bucket(n)})
    table.merge(reduce(parsed, is_valid_record()), reduce, HISTORY_KEYS, reduced=True)


def value_periods(history: DataFrame) -> DataFrame:
    """The periods in which each value was the known one: series_id, date, value, valid_from and
    valid_to, which is NULL while the value holds. A window holds the fetches of one date."""
    w = Window.partitionBy("series_id", "date").orderBy("fetched_at")
    changed = history.withColumn("_before", F.lag("value").over(w)).where(~F.col("value").eqNullSafe(F.col("_before")))
    return changed.select(
        "series_id", "date", "value", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(w).alias("valid_to"))


def daily_value_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Merge all landed daily records into a stored history and return every value that a daily
    observation ever had, with the period in which it was the known one.

    Without `path`, a new table folder is created under the checkpoint root for this run.
    """
    table = history_table(spark, path or new_run_dir(spark, "daily_history"))
    add_to_history(table, Landing(spark, data_dir).daily_obs)
    return value_periods(table.read())
