-- Each monthly rate series over its whole history: only valid periods with plain decimal
-- values count; earliest fetched payload wins; row-counted MoM and YoY.
WITH p AS (
  SELECT payload_id, series_id, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
              THEN json_extract(body, '$[0].resultados[0].series[0].serie') END AS serie
  FROM payloads WHERE shape = 'period_map'
), e AS (
  SELECT payload_id, series_id, fetched_at, serie, unnest(json_keys(serie)) AS period
  FROM p WHERE json_type(serie) = 'OBJECT'
), t AS (
  SELECT payload_id, series_id, fetched_at,
         CASE WHEN regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')
              THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 5, 2) AS INTEGER), 1) END AS month,
         regexp_replace(json_extract_string(serie, '$."' || period || '"'), '^\s+|\s+$', '', 'g') AS raw
  FROM e
), lv AS (
  SELECT series_id, month, CAST(raw AS DOUBLE) AS rate
  FROM t
  WHERE month IS NOT NULL AND regexp_full_match(raw, '[+-]?[0-9]+(\.[0-9]+)?')
  QUALIFY row_number() OVER (PARTITION BY series_id, month ORDER BY fetched_at, payload_id) = 1
)
SELECT series_id, month, rate,
       rate / nullif(lag(rate, 1) OVER w, 0) - 1 AS mom,
       rate / nullif(lag(rate, 12) OVER w, 0) - 1 AS yoy,
       strftime(month, '%Y-%m') AS month_key
FROM lv
WINDOW w AS (PARTITION BY series_id ORDER BY month)
