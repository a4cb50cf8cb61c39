-- Index changes where a NULL level is first replaced by the latest earlier level.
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
         json_extract_string(serie, '$."' || period || '"') AS raw
  FROM e
), lv AS (
  SELECT series_id, month,
         CASE WHEN regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS level
  FROM t
  WHERE month BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'
  QUALIFY row_number() OVER (PARTITION BY series_id, month ORDER BY fetched_at, payload_id) = 1
), filled AS (
  SELECT *, last_value(level IGNORE NULLS) OVER (PARTITION BY series_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS f
  FROM lv
)
SELECT series_id, month, level,
       f / nullif(lag(f, 1) OVER w, 0) - 1 AS mom,
       f / nullif(lag(f, 12) OVER w, 0) - 1 AS yoy
FROM filled
WINDOW w AS (PARTITION BY series_id ORDER BY month)
