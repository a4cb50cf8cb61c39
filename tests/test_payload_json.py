"""Bodies that only look like valid JSON, or like the expected shape, give no rows.

All bodies are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from seriesmart.functions.parse import normalized_code
from seriesmart.plans.rates import with_payload_status
from seriesmart.sources.payloads import decode_daily_series, decode_indicator_panel, decode_period_map

RECORD = '{"data": "02/01/2020", "valor": "4.0"}'
MAP = '[{"resultados": [{"series": [{"serie": {"202001": "1"}}]}]}]'
PAGE = '{"country": {"id": "AA", "value": "A"}, "date": "2020", "value": 1}'
BODIES = [
    ("records", f"[{RECORD}]", "ok"), ("records", f" [{RECORD}]\n", "ok"), ("records", f"[{RECORD}] xyz", "not_json"),
    ("records", f"[{RECORD}], []", "not_json"), ("records", f"[{RECORD}]".replace('"', "'"), "not_json"),
    ("records", f"[{RECORD}, null]", "wrong_shape"), ("records", RECORD, "wrong_shape"),
    ("period_map", MAP, "ok"), ("period_map", MAP + " x", "not_json"),
    ("envelope", "[{}, [" + PAGE + "]]", "ok"), ("envelope", "[{}, [" + PAGE + "]] x", "not_json"),
    ("envelope", '[{}, "[]"]', "wrong_shape"), ("envelope", "[{}, []]", "ok"),
]


def test_status_and_rows_of_odd_bodies(spark):
    bodies = spark.createDataFrame(
        [(i, i, i, shape, body) for i, (shape, body, _) in enumerate(BODIES)],
        "payload_id long, request_id long, series_id long, shape string, body string")
    status = {r["payload_id"]: r["status"] for r in with_payload_status(bodies).collect()}
    assert status == {i: s for i, (_, _, s) in enumerate(BODIES)}
    decoded = set()
    for decode in (decode_daily_series, decode_period_map, decode_indicator_panel):
        decoded |= {r["payload_id"] for r in decode(bodies).collect()}
    assert decoded == {0, 1, 7, 9}


def test_codes_fold_every_character(spark):
    folding = [chr(i) for i in range(0x110000) if chr(i).casefold() != chr(i)]
    pairs = spark.createDataFrame([(c, c.casefold()) for c in folding], "code string, folded string")
    assert pairs.where(normalized_code("code") != F.col("folded")).count() == 0
