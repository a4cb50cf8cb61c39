"""Structured Streaming jobs over landing folders.

Each job reads the Parquet files landing in a folder as a stream and keeps a stored table
current. Progress lives in a checkpoint folder, so a stopped job restarts where it left
off. Writes are idempotent per micro-batch: upserting jobs merge each batch into keyed
Parquet tables with an associative reduction (a replayed batch changes nothing),
appending jobs overwrite the batch's own partition (`batch_id=<n>`) or use the file
sink's commit log, so no row is lost or doubled across restarts.

Every job takes an explicit table path and checkpoint path; without them a fresh pair is
created under `spark.checkpoint.dir` for the run. `trigger="available_now"` processes all
files present and stops; `"continuous"` keeps the query running and returns it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seriesmart.functions.parse import month_floor
from seriesmart.operators.panel import clean_panel_rows
from seriesmart.operators.series import EARLIEST_ORDER, is_valid_record, parse_daily_records, pick_winner
from seriesmart.plans.rates import with_payload_status
from seriesmart.sources.landed import read_landed, stream_landed
from seriesmart.sources.payloads import decode_daily_series
from seriesmart.sources.store import KeyedTable, ensure_checkpointing, new_run_dir, series_bucket, table_buckets

DAILY_TABLE_SCHEMA = (
    "series_id bigint, date date, value double, fetched_at timestamp_ntz, "
    "request_id bigint, pos int, year int, bucket int"
)
MONTHLY_TABLE_SCHEMA = (
    "series_id bigint, month date, avg double, days bigint, batch_id bigint, year int, bucket int"
)
# Keyed daily and monthly tables are partitioned by (year, series bucket): a batch that
# touches a few series rewrites a few buckets of the years it touches, not whole years.
# The bucket count is fixed per table when it is created (see `table_buckets`).
SERIES_PARTITIONS = ("year", "bucket")
MONITOR_TABLE_SCHEMA = (
    "shape string, hour timestamp_ntz, attempts bigint, failed bigint, timeouts bigint, "
    "batch_id bigint, day date"
)
ATTEMPT_TABLE_SCHEMA = "attempt_id bigint, series_id bigint, hour timestamp_ntz, status string, day date"
ATTEMPT_COUNTS = {"attempts": "true", "failed": "status <> 'ok'", "timeouts": "status = 'timeout'"}


def _paths(spark: SparkSession, job: str, table: str | None, checkpoint: str | None) -> tuple[str, str]:
    if table and checkpoint:
        return table, checkpoint
    run = new_run_dir(spark, job)
    return table or f"{run}/table", checkpoint or f"{run}/checkpoint"


def _start(writer, checkpoint: str, trigger: str) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger == "available_now":
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    if trigger == "continuous":
        return writer.trigger(processingTime="1 minute").start()
    raise ValueError(f"unknown trigger: {trigger}")


def _earliest_reduce(df: DataFrame) -> DataFrame:
    """Earliest fetched valid record per (series, date): associative and idempotent."""
    return pick_winner(
        df, ("series_id", "date", "year", "bucket"), EARLIEST_ORDER, ("value", "fetched_at", "request_id", "pos")
    )


DAILY_KEYS = ("series_id", "date", "year", "bucket")
MONTHLY_KEYS = ("series_id", "month", "year", "bucket")
MONITOR_KEYS = ("shape", "hour", "day")


def _daily_winners(batch: DataFrame, buckets: int) -> DataFrame:
    """The batch's earliest valid record per key, reduced before it meets the table.

    The batch is spread on its record key (a micro-batch is often one file, one scan
    task) so dates and values are parsed on every core, once each: invalid records are
    kept out by the winner condition, not by a filter Catalyst would push below the
    parsing. The reduction combines map-side before its shuffle.
    """
    parsed = parse_daily_records(batch).withColumns(
        {"year": F.year("date"), "bucket": series_bucket(buckets)}
    )
    return pick_winner(
        parsed, DAILY_KEYS, EARLIEST_ORDER, ("value", "fetched_at", "request_id", "pos"), only=is_valid_record()
    )


def daily_table(spark: SparkSession, path: str) -> KeyedTable:
    """The clean daily table at `path`, with the record that each value came from."""
    return KeyedTable(spark, path, DAILY_TABLE_SCHEMA, SERIES_PARTITIONS)


def upsert_daily(spark: SparkSession, path: str, batch: DataFrame, buckets: int | None = None) -> None:
    """Merge landed daily records into the clean daily table at `path` (created with
    `buckets` series buckets when it does not exist yet)."""
    n = table_buckets(spark, path, buckets)
    daily_table(spark, path).merge(_daily_winners(batch, n), _earliest_reduce, DAILY_KEYS, reduced=True)


def stream_daily_bronze(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
    series_buckets: int | None = None,
) -> DataFrame:
    """Keep the clean daily table (earliest fetched valid value per date) current from
    landed daily record files, and return it once the available files are processed.
    `series_buckets` sizes a new table's (year, bucket) partitions."""
    table, checkpoint = _paths(spark, "stream_daily_bronze", table, checkpoint)
    ensure_checkpointing(spark)
    table_buckets(spark, table, series_buckets)
    source = stream_landed(spark, data_dir, "daily_obs", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        upsert_daily(batch.sparkSession, table, batch)

    _start(source.writeStream.foreachBatch(apply), checkpoint, trigger)
    return daily_table(spark, table).read().select("series_id", "date", "value")


def _latest_batch_reduce(keys: tuple[str, ...], values: tuple[str, ...]):
    def reduce(df: DataFrame) -> DataFrame:
        return pick_winner(df, keys, ("batch_id",), values, latest=True)

    return reduce


def monthly_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored monthly means at `path`."""
    return KeyedTable(spark, path, MONTHLY_TABLE_SCHEMA, SERIES_PARTITIONS)


def stream_monthly_mean(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
    series_buckets: int | None = None,
) -> DataFrame:
    """Keep monthly means of every clean daily series current as records land.

    Each batch first merges its records into the clean daily table (so a late record
    fetched earlier replaces a date's value), then recomputes only the months it touched
    from that table and replaces those rows in the monthly table.
    """
    table, checkpoint = _paths(spark, "stream_monthly_mean", table, checkpoint)
    daily_path, monthly_path = f"{table}/daily", f"{table}/monthly"
    ensure_checkpointing(spark)
    buckets = table_buckets(spark, daily_path, series_buckets)
    table_buckets(spark, monthly_path, buckets)
    source = stream_landed(spark, data_dir, "daily_obs", max_files_per_trigger)
    reduce = _latest_batch_reduce(MONTHLY_KEYS, ("avg", "days", "batch_id"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        winners = _daily_winners(batch, buckets).persist()
        stored = daily_table(session, daily_path)
        stored.merge(winners, _earliest_reduce, DAILY_KEYS, reduced=True)
        touched = winners.select("series_id", month_floor("date").alias("month"), "year", "bucket").distinct()
        recomputed = (
            stored.read().join(touched.select(*SERIES_PARTITIONS).distinct(), list(SERIES_PARTITIONS), "left_semi")
            .withColumn("month", month_floor("date"))
            .join(touched, list(MONTHLY_KEYS), "left_semi")
            .repartition(session.sparkContext.defaultParallelism, *MONTHLY_KEYS)
            .groupBy(*MONTHLY_KEYS)
            .agg(F.avg("value").alias("avg"), F.count("value").alias("days"))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        monthly_table(session, monthly_path).merge(recomputed, reduce, MONTHLY_KEYS, reduced=True)
        winners.unpersist()

    _start(source.writeStream.foreachBatch(apply), checkpoint, trigger)
    return monthly_table(spark, monthly_path).read().select("series_id", "month", "avg", "days")


DECODED_SCHEMA = "payload_id bigint, series_id bigint, pos int, date date, value double, batch_id bigint"
PAYLOAD_QUARANTINE_SCHEMA = (
    "payload_id bigint, request_id bigint, series_id bigint, fetched_at timestamp_ntz, "
    "status string, body string, batch_id bigint"
)


def _append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a micro-batch as its own partition; a replay of the batch replaces it."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the micro-batches at `path`; none before the first batch."""
    try:
        rows = spark.read.schema(schema).parquet(path)
    except AnalysisException:
        rows = spark.createDataFrame([], schema)
    return rows.drop("batch_id")


def stream_payload_decode(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Decode record-array bodies as they land into typed daily rows; unusable bodies of any
    shape go to a quarantine table with their status. Each payload is decoded once."""
    table, checkpoint = _paths(spark, "stream_payload_decode", table, checkpoint)
    rows_path, quarantine_path = f"{table}/rows", f"{table}/quarantine"
    source = stream_landed(spark, data_dir, "payloads", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        records = with_payload_status(batch).persist()
        try:
            usable = records.where(F.col("status") == "ok")
            _append_batch(
                decode_daily_series(usable).select("payload_id", "series_id", "pos", "date", "value"),
                rows_path, batch_id,
            )
            _append_batch(
                records.where(F.col("status") != "ok").select(
                    "payload_id", "request_id", "series_id", "fetched_at", "status", "body"
                ),
                quarantine_path, batch_id,
            )
        finally:
            records.unpersist()

    _start(source.writeStream.foreachBatch(apply), checkpoint, trigger)
    return _read_batches(spark, rows_path, DECODED_SCHEMA)


def read_payload_quarantine(spark: SparkSession, table: str) -> DataFrame:
    return _read_batches(spark, f"{table}/quarantine", PAYLOAD_QUARANTINE_SCHEMA)


PANEL_ROWS_SCHEMA = (
    "request_id bigint, page int, pos int, indicator_id string, country_id string, "
    "country string, year bigint, value double"
)


def stream_panel_landing(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean landed panel records as they land and append the typed rows exactly once.

    The Parquet file sink commits each batch's files in its own log, and readers of the
    folder only see committed files, so a restart neither repeats nor skips a row.
    """
    table, checkpoint = _paths(spark, "stream_panel_landing", table, checkpoint)
    source = stream_landed(spark, data_dir, "panel_obs", max_files_per_trigger)
    rows = clean_panel_rows(source).drop("fetched_at")
    _start(rows.writeStream.format("parquet").outputMode("append").option("path", table), checkpoint, trigger)
    return spark.read.schema(PANEL_ROWS_SCHEMA).parquet(table)


def stream_fetch_monitor(
    spark: SparkSession,
    data_dir: str,
    table: str | None = None,
    checkpoint: str | None = None,
    trigger: str = "available_now",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly attempts, failures and timeouts per payload shape while the fetch log lands.

    Attempts are merged into a stored table by id and day, where copies of a log line meet
    however late they come, and the days that a batch touches are counted anew from it. So the
    stream keeps no state of its own, and a batch costs as much as its days hold. The shape
    comes from the catalogue as it is when a day is counted.
    """
    table, checkpoint = _paths(spark, "stream_fetch_monitor", table, checkpoint)
    attempts_path, hours_path = f"{table}/attempts", f"{table}/hours"
    ensure_checkpointing(spark)
    source = stream_landed(spark, data_dir, "fetch_log", max_files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        new = batch.select(
            "attempt_id", "series_id", F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("hour"), "status",
            F.to_date("requested_at").alias("day")).persist()
        attempts = KeyedTable(session, attempts_path, ATTEMPT_TABLE_SCHEMA, ("day",))
        attempts.merge(new, lambda rows: rows.dropDuplicates(["attempt_id", "day"]), ("attempt_id", "day"))
        shapes = read_landed(session, data_dir, "series_catalog").select("series_id", "shape")
        counts = (
            attempts.read().join(new.select("day").distinct(), "day", "left_semi")
            .groupBy("series_id", "hour", "day")
            .agg(*(F.count(F.when(F.expr(c), 1)).alias(n) for n, c in ATTEMPT_COUNTS.items()))
            .join(shapes, "series_id", "left")
            .groupBy("shape", "hour", "day").agg(*(F.sum(n).alias(n) for n in ATTEMPT_COUNTS))
            .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        )
        KeyedTable(session, hours_path, MONITOR_TABLE_SCHEMA, ("day",)).merge(
            counts, _latest_batch_reduce(MONITOR_KEYS, (*ATTEMPT_COUNTS, "batch_id")), MONITOR_KEYS, reduced=True)
        new.unpersist()

    _start(source.writeStream.foreachBatch(apply), checkpoint, trigger)
    return KeyedTable(spark, hours_path, MONITOR_TABLE_SCHEMA, ("day",)).read().select("shape", "hour", *ATTEMPT_COUNTS)
