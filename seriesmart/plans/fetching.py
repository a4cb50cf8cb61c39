"""Jobs over the series catalogue and the fetch log: planning, retries and reconciliation.

The fetch log can hold exact copies of a line; they collapse on `attempt_id` (copies
share it), which is a hash aggregation keyed by a unique id, so it spreads evenly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.sources.landed import Landing
from seriesmart.sources.requests import panel_requests, replay_payloads, request_windows

CURRENT_YEAR = 2025


def fetch_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fetch log with exact copies of a line counted once."""
    return Landing(spark, data_dir).fetch_log.dropDuplicates(["attempt_id"])


def request_plan(spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Ten-year request windows of every daily series in the catalogue, with parameters."""
    return request_windows(Landing(spark, data_dir).series_catalog, current_year, 10)


def monthly_panel_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The service request of every monthly and every yearly panel series in the catalogue."""
    land = Landing(spark, data_dir)
    return panel_requests(land.series_catalog, land.countries)


def restart_pending(spark: SparkSession, data_dir: str, current_year: int = CURRENT_YEAR) -> DataFrame:
    """Planned windows without a successful fetch of exactly that window.

    A restart passes this table to the fetcher, so it fetches only what is missing.
    """
    plan = request_plan(spark, data_dir, current_year)
    done = Landing(spark, data_dir).fetch_log.where(F.col("status") == "ok").select(
        "series_id", "window_start", "window_end"
    )
    return plan.join(done, ["series_id", "window_start", "window_end"], "left_anti").select(
        "series_id", "window_no", "window_start", "window_end", "start_param", "end_param"
    )


def retry_queue(spark: SparkSession, data_dir: str, max_attempts: int = 3, backoff_s: float = 1.5) -> DataFrame:
    """Requests without a successful attempt: retry (with linear backoff) or give up."""
    log = fetch_attempts(spark, data_dir)
    order = F.struct("attempt", "requested_at")
    per_request = log.groupBy("request_id").agg(
        F.max((F.col("status") == "ok").cast("int")).alias("any_ok"),
        F.min("series_id").alias("series_id"),
        F.countDistinct("attempt").alias("attempts"),
        F.max_by(F.struct("status", "http_status", "requested_at"), order).alias("last"),
    ).where(F.col("any_ok") == 0)
    retry = F.col("attempts") < max_attempts
    delay = F.make_dt_interval(secs=(F.col("attempts") * backoff_s).cast("decimal(18,6)"))
    return per_request.select(
        "request_id", "series_id",
        F.col("attempts").cast("int"),
        F.col("last.status").alias("last_status"),
        F.col("last.http_status").alias("last_http_status"),
        F.col("last.requested_at").alias("last_requested_at"),
        F.when(retry, F.lit("retry")).otherwise(F.lit("give_up")).alias("action"),
        F.when(retry, F.col("last.requested_at") + delay).alias("retry_after"),
    )


def payload_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay landed and failed requests against the recorded responses, with three attempts each,
    into rows that the decoders read like payloads."""
    land = Landing(spark, data_dir)
    return replay_payloads(land.fetch_log, land.payloads)


def fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily fetch health per payload shape: attempts, failures, timeouts, distinct
    requests and nearest-rank p50/p95 latency."""
    log = fetch_attempts(spark, data_dir)
    shapes = Landing(spark, data_dir).series_catalog.select("series_id", "shape")
    rows = log.join(shapes, "series_id", "left")
    out = rows.groupBy("shape", F.to_date("requested_at").alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") != "ok", 1)).alias("failed"),
        F.count(F.when(F.col("status") == "timeout", 1)).alias("timeouts"),
        F.countDistinct("request_id").alias("requests"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_ms)").alias("p50_ms"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY duration_ms)").alias("p95_ms"),
    )
    return out.select(
        "shape", "day", "attempts", "failed", "timeouts", "requests",
        F.col("p50_ms").cast("bigint"), F.col("p95_ms").cast("bigint"),
    )


def landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily requests where the fetch log and the landed records disagree."""
    land = Landing(spark, data_dir)
    landed = land.daily_obs.select("request_id", "series_id", "pos").distinct().groupBy("request_id").agg(
        F.count(F.lit(1)).alias("records"), F.min("series_id").alias("obs_series")
    )
    logged = land.fetch_log.groupBy("request_id").agg(
        F.max((F.col("status") == "ok").cast("int")).alias("has_ok"),
        F.max(F.col("window_start").isNotNull().cast("int")).alias("is_daily"),
        F.min("series_id").alias("log_series"),
    )
    bodies = land.payloads.select("request_id").distinct().withColumn("has_body", F.lit(1))
    j = landed.join(logged, "request_id", "full").join(bodies, "request_id", "left")
    considered = F.col("records").isNotNull() | (F.col("is_daily") == 1)
    has_ok = F.coalesce(F.col("has_ok"), F.lit(0)) == 1
    issue = (
        F.when(has_ok & F.col("records").isNull() & F.col("has_body").isNull(), F.lit("ok_without_records"))
        .when(F.col("records").isNotNull() & ~has_ok, F.lit("records_without_ok"))
    )
    return j.where(considered).select(
        "request_id",
        F.coalesce("obs_series", "log_series").alias("series_id"),
        issue.alias("issue"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
    ).where(F.col("issue").isNotNull())
