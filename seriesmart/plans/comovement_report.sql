-- Per mart pair and month: both YoY changes and the 24-row rolling correlation of MoM.
WITH parsed AS (
  SELECT series_id, request_id, pos, fetched_at,
         CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM daily_obs
), clean AS (
  SELECT series_id, date, value FROM parsed
  WHERE date IS NOT NULL AND value IS NOT NULL AND date BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'
  QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at, request_id, pos) = 1
), dm AS (
  SELECT series_id, month, avg,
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
         json_extract_string(serie, '$."' || period || '"') AS raw
  FROM pe
), lv AS (
  SELECT series_id, month,
         CASE WHEN regexp_full_match(regexp_replace(raw, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(raw, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS level
  FROM pt
  WHERE month BETWEEN DATE '2010-01-01' AND DATE '2025-12-31'
  QUALIFY row_number() OVER (PARTITION BY series_id, month ORDER BY fetched_at, payload_id) = 1
), ir AS (
  SELECT series_id, month, level,
         level / nullif(lag(level, 1) OVER w, 0) - 1 AS mom,
         level / nullif(lag(level, 12) OVER w, 0) - 1 AS yoy
  FROM lv WINDOW w AS (PARTITION BY series_id ORDER BY month)
), pairs AS (
  SELECT c.target_id, c.series_id AS driver_id FROM series_catalog c
  WHERE c.target_id IS NOT NULL AND c.series_id IN (SELECT series_id FROM daily_obs)
), joined AS (
  SELECT p.target_id, p.driver_id, t.month, t.level, t.mom, t.yoy,
         d.avg AS driver_avg, d.mom AS driver_mom, d.yoy AS driver_yoy
  FROM pairs p JOIN ir t ON t.series_id = p.target_id
  LEFT JOIN dm d ON d.series_id = p.driver_id AND d.month = t.month
), mart AS (
  SELECT *,
         lag(driver_mom, 1) OVER w AS driver_mom_lag1, lag(driver_mom, 3) OVER w AS driver_mom_lag3,
         lag(driver_mom, 6) OVER w AS driver_mom_lag6, lag(driver_mom, 12) OVER w AS driver_mom_lag12
  FROM joined WINDOW w AS (PARTITION BY target_id, driver_id ORDER BY month)
)
SELECT target_id, driver_id, month, yoy, driver_yoy,
       CASE WHEN count(mom + driver_mom) OVER f = 24
            THEN covar_samp(mom, driver_mom) OVER f / nullif(stddev_samp(mom) OVER f * stddev_samp(driver_mom) OVER f, 0)
       END AS corr24
FROM mart
WINDOW f AS (PARTITION BY target_id, driver_id ORDER BY month ROWS BETWEEN 23 PRECEDING AND CURRENT ROW)
