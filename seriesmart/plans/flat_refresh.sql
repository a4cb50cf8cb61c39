-- Flat month-key mart: all-history driver monthly averages joined to trailing rate series.
WITH parsed AS (
  SELECT series_id, request_id, pos, fetched_at,
         CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM daily_obs
), clean AS (
  SELECT series_id, date, value FROM parsed
  WHERE date IS NOT NULL AND value IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at, request_id, pos) = 1
), dm AS (
  SELECT series_id, strftime(month, '%Y-%m') AS month_key, avg,
         avg / nullif(lag(avg, 1) OVER w, 0) - 1 AS mom,
         avg / nullif(lag(avg, 12) OVER w, 0) - 1 AS yoy
  FROM (SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS month, avg(value) AS avg FROM clean GROUP BY ALL)
  WINDOW w AS (PARTITION BY series_id ORDER BY month)
), pm AS (
  SELECT payload_id, series_id, fetched_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY'
              THEN json_extract(body, '$[0].resultados[0].series[0].serie') END AS serie
  FROM payloads WHERE shape = 'period_map'
), pe AS (
  SELECT payload_id, series_id, fetched_at, serie, unnest(json_keys(serie)) AS period
  FROM pm WHERE json_type(serie) = 'OBJECT'
), pt AS (
  SELECT payload_id, series_id, fetched_at,
         CASE WHEN regexp_full_match(period, '[0-9]{4}(0[1-9]|1[0-2])')
              THEN make_date(CAST(substr(period, 1, 4) AS INTEGER), CAST(substr(period, 5, 2) AS INTEGER), 1) END AS month,
         regexp_replace(json_extract_string(serie, '$."' || period || '"'), '^\s+|\s+$', '', 'g') AS raw
  FROM pe
), lv AS (
  SELECT series_id, month, CAST(raw AS DOUBLE) AS rate FROM pt
  WHERE month IS NOT NULL AND regexp_full_match(raw, '[+-]?[0-9]+(\.[0-9]+)?')
  QUALIFY row_number() OVER (PARTITION BY series_id, month ORDER BY fetched_at, payload_id) = 1
), tr AS (
  SELECT series_id, month, rate,
         rate / nullif(lag(rate, 1) OVER w, 0) - 1 AS rate_mom,
         rate / nullif(lag(rate, 12) OVER w, 0) - 1 AS rate_yoy,
         strftime(month, '%Y-%m') AS month_key
  FROM lv WINDOW w AS (PARTITION BY series_id ORDER BY month)
), pairs AS (
  SELECT target_id, series_id AS driver_id FROM series_catalog
  WHERE target_id IS NOT NULL AND series_id IN (SELECT series_id FROM daily_obs)
)
SELECT p.target_id, p.driver_id, t.month, t.rate, t.rate_mom, t.rate_yoy, t.month_key,
       d.avg AS driver_avg, d.mom AS driver_mom, d.yoy AS driver_yoy
FROM pairs p JOIN tr t ON t.series_id = p.target_id
LEFT JOIN dm d ON d.series_id = p.driver_id AND d.month_key = t.month_key
