"""Readers for the landed raw tables, with declared schemas.

Schemas are declared rather than inferred, so a scan never samples files first and a
projection reaches the Parquet reader as a pruned `ReadSchema`. Timestamps are kept
without a zone (`timestamp_ntz`), as the services send them, so no session time zone
can shift them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LANDED_SCHEMAS: dict[str, str] = {
    "countries": "country_id string, name string, region string, income_group string",
    "series_catalog": (
        "series_id bigint, code string, name string, frequency string, shape string, "
        "unit string, country_id string, target_id bigint, start_year int, end_year int, "
        "active boolean, updated_at timestamp_ntz"
    ),
    "fetch_log": (
        "attempt_id bigint, request_id bigint, series_id bigint, window_start date, "
        "window_end date, attempt int, requested_at timestamp_ntz, status string, "
        "http_status int, duration_ms bigint, response_bytes bigint, error string"
    ),
    "payloads": (
        "payload_id bigint, request_id bigint, series_id bigint, shape string, "
        "fetched_at timestamp_ntz, content_type string, body string"
    ),
    "daily_obs": (
        "series_id bigint, request_id bigint, pos int, data string, valor string, "
        "fetched_at timestamp_ntz"
    ),
    "panel_obs": (
        "request_id bigint, page int, pos int, indicator_id string, country_id string, "
        "country string, date string, value string, fetched_at timestamp_ntz"
    ),
}


def landed_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one landed table `<data_dir>/<name>.parquet` (a file or a folder)."""
    return spark.read.schema(LANDED_SCHEMAS[name]).parquet(landed_path(data_dir, name))


def stream_landed(
    spark: SparkSession,
    source_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Streaming scan of the landed table `name` in `source_dir`: the Parquet files `<name>*.parquet`,
    and the files in folders of such a name.

    A landing folder receives new files over time; each micro-batch picks up the files
    that arrived since the last committed offset, which the checkpoint records.
    """
    reader = spark.readStream.schema(LANDED_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{source_dir.rstrip('/')}/{name}*.parquet")


class Landing:
    """The landed tables of one landing folder, read lazily by name."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDED_SCHEMAS:
            return read_landed(self.spark, self.data_dir, name)
        raise AttributeError(name)
