"""Decoders for the three JSON response shapes, as Spark jobs over a payload table.

A payload table holds one raw response body per row. Each decoder is a projection
plus a generator (`posexplode` / `explode`) over `from_json` with a declared schema,
so any number of payloads decode in parallel, one body per task row, and a body that
is not valid JSON simply yields no rows.

Shapes:
  records     `[{"data": "dd/MM/yyyy", "valor": "number"}, ...]`
  period_map  `[{"resultados": [{"series": [{"serie": {"YYYYMM": "value"}}]}]}]`
  envelope    `[metadata, [{"indicator": {...}, "country": {...}, "date": ..., "value": ...}]]`
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.functions.parse import json_number, parse_dmy, period_month, plain_decimal, whole_number
from seriesmart.operators.clean import drop_null_time, filter_year_range

RECORDS_SCHEMA = "array<struct<data:string,valor:string>>"
PERIOD_MAP_SCHEMA = (
    "array<struct<resultados:array<struct<series:array<struct<serie:map<string,string>>>>>>>"
)
ENVELOPE_SCHEMA = "array<string>"
ENVELOPE_META_SCHEMA = "struct<page:string,pages:string,per_page:string,total:string>"
ENVELOPE_RECORD_SCHEMA = (
    "struct<indicator:struct<id:string,value:string>,country:struct<id:string,value:string>,date:string,value:string>"
)

_ARRAY_START = r"^\s*\["
_OBJECT_START = r"^\s*\{"


def _sole_value(body: Column, schema: str) -> Column:
    """The one JSON value of a body; NULL when it isn't valid JSON. Inside brackets, text after
    the value or a second value can't go unnoticed, as a bare from_json would let it."""
    values = F.from_json(F.concat(F.lit("["), body, F.lit("]")), f"array<{schema}>", {"allowSingleQuotes": "false"})
    return F.when(F.size(values) == 1, F.get(values, 0))


def is_valid_json(body: Column) -> Column:
    """Whether a body is exactly one JSON value."""
    return _sole_value(body, "string").isNotNull()


def _json_array(body: Column, schema: str) -> Column:
    # from_json wraps a bare object into a one-element array; a body must really be an array.
    return F.when(body.rlike(_ARRAY_START), _sole_value(body, schema))


def record_array(body: str | Column = "body") -> Column:
    """The record array of a `records` body, or NULL when the body is not an array of objects."""
    records = _json_array(F.col(body) if isinstance(body, str) else body, RECORDS_SCHEMA)
    return F.when(~F.exists(records, lambda r: r.isNull()), records)


def period_serie(body: str | Column = "body") -> Column:
    """The counted period map: first element, first result, first series, `serie`; else NULL."""
    parsed = _json_array(F.col(body) if isinstance(body, str) else body, PERIOD_MAP_SCHEMA)
    first_result = F.get(F.get(parsed, 0).getField("resultados"), 0)
    return F.get(first_result.getField("series"), 0).getField("serie")


def envelope_parts(body: str | Column = "body") -> Column:
    """The outer envelope array with each element kept as raw JSON text, or NULL. Element 1 is
    NULL unless it is an array: as text, a string such as "[]" would look like one."""
    b = F.col(body) if isinstance(body, str) else body
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(b), "$[1]", "variant"))
    is_array = F.coalesce(kind.startswith("ARRAY"), F.lit(True))
    return F.transform(_json_array(b, ENVELOPE_SCHEMA), lambda part, i: F.when((i != 1) | is_array, part))


def _variant_record(item: Column) -> Column:
    """A panel record with every field as text; fields that are missing, or sit in something
    other than an object, are NULL."""
    text = lambda path: F.try_variant_get(item, path, "string")
    named = lambda part: F.struct(text(f"$.{part}.id").alias("id"), text(f"$.{part}.value").alias("value"))
    return F.struct(
        named("indicator").alias("indicator"), named("country").alias("country"),
        text("$.date").alias("date"), text("$.value").alias("value"))


def envelope_records(parts: str | Column = "parts") -> Column:
    """Element 1 of an envelope, decoded as records; NULL unless it is an array.

    Each item is decoded by itself, so one that isn't a record becomes a record of NULLs and
    costs the others nothing. Variants refuse objects that name a key twice; such pages are
    decoded from their text, where the last value counts.
    """
    p = F.col(parts) if isinstance(parts, str) else parts
    element = F.when(F.get(p, 1).rlike(_ARRAY_START), F.get(p, 1))
    items = F.try_variant_get(F.try_parse_json(element), "$", "array<variant>")
    texts = F.transform(F.from_json(element, "array<string>"), lambda x: F.from_json(x, ENVELOPE_RECORD_SCHEMA))
    return F.coalesce(F.transform(items, _variant_record), texts)


def envelope_meta(parts: str | Column = "parts") -> Column:
    """Element 0 of an envelope (page, pages, per_page, total) when it is an object; else NULL."""
    p = F.col(parts) if isinstance(parts, str) else parts
    element = F.get(p, 0)
    return F.when(element.rlike(_OBJECT_START), F.from_json(element, ENVELOPE_META_SCHEMA))


def explode_records(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of each `records` body: payload columns, `pos`, raw `data`/`valor`."""
    return (
        payloads.where(F.col("shape") == "records")
        .select(
            "payload_id", "series_id", *extra,
            F.posexplode(record_array("body")).alias("pos", "rec"),
        )
        .select(
            "payload_id", "series_id", *extra, "pos",
            F.col("rec.data").alias("data"), F.col("rec.valor").alias("valor"),
        )
    )


def decode_daily_series(
    payloads: DataFrame, extra: tuple[str, ...] = (), keep_undated: bool = False
) -> DataFrame:
    """Typed daily rows of `records` bodies: undated records dropped, junk values kept as NULL.

    Columns: payload_id, series_id, [extra...], pos, date, value. Nothing is deduplicated:
    a body landed twice gives its rows twice, under each payload_id. `keep_undated` keeps
    undated records with a NULL date, for callers that leave them out inside their own
    aggregation (a filter here parses each date a second time).
    """
    typed = explode_records(payloads, extra).select(
        "payload_id", "series_id", *extra,
        F.col("pos").cast("int").alias("pos"),
        parse_dmy("data").alias("date"),
        plain_decimal("valor").alias("value"),
    )
    return typed if keep_undated else drop_null_time(typed, "date")


def explode_period_map(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per entry of the counted map of each `period_map` body: `period`, raw `raw_value`."""
    return payloads.where(F.col("shape") == "period_map").select(
        "payload_id", "series_id", *extra,
        F.explode(period_serie("body")).alias("period", "raw_value"),
    )


def decode_period_map(
    payloads: DataFrame,
    start_year: int | None = None,
    end_year: int | None = None,
    counted_only: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Monthly rows of period maps: payload_id, series_id, [extra...], month, value.

    Keys that are not a valid `YYYYMM` give no row. Junk values are NULL, or, with
    `counted_only`, the entry is dropped. The optional inclusive year range is applied
    to the month before anything else.
    """
    rows = explode_period_map(payloads, extra).select(
        "payload_id", "series_id", *extra,
        period_month("period").alias("month"),
        plain_decimal("raw_value").alias("value"),
    )
    rows = filter_year_range(rows, "month", start_year, end_year)
    return rows.where(F.col("value").isNotNull()) if counted_only else rows


def explode_envelope(payloads: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per record of element 1 of each `envelope` body, with the page metadata."""
    parsed = payloads.where(F.col("shape") == "envelope").select(
        "payload_id", "series_id", "request_id", *extra,
        envelope_parts("body").alias("parts"),
    )
    return parsed.select(
        "payload_id", "series_id", "request_id", *extra,
        envelope_meta("parts").alias("meta"),
        F.posexplode(envelope_records("parts")).alias("pos", "rec"),
    )


def decode_indicator_panel(
    payloads: DataFrame,
    start_year: int | None = 2000,
    end_year: int | None = 2025,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Yearly country rows of envelope pages: payload_id, [extra...], pos, indicator_id,
    country_id, country, year, value (plus the page number as `page`).

    Every page is its own payload, so all pages contribute; a page landed twice
    contributes twice. Records whose date is not a whole year in range are dropped.
    """
    rows = explode_envelope(payloads, extra).select(
        "payload_id", "series_id", "request_id", *extra,
        F.col("pos").cast("int").alias("pos"),
        whole_number(F.col("meta.page")).cast("int").alias("page"),
        F.col("rec.indicator.id").alias("indicator_id"),
        F.col("rec.country.id").alias("country_id"),
        F.col("rec.country.value").alias("country"),
        whole_number(F.col("rec.date")).alias("year"),
        json_number(F.col("rec.value")).alias("value"),
    )
    in_range = filter_year_range(rows, "year", start_year, end_year, is_date=False)
    return in_range.withColumn("year", F.col("year").cast("int"))
