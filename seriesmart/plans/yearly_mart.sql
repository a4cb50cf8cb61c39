-- The mart by calendar year, with the tax revenue share of each driver's country.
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
), t AS (
  SELECT request_id, page, pos, indicator_id, country_id, fetched_at,
         regexp_replace(date, '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS v
  FROM panel_obs
), landed AS (
  SELECT indicator_id, upper(regexp_replace(country_id, '^\s+|\s+$', '', 'g')) AS country_id,
         CAST(TRY_CAST(d AS DOUBLE) AS BIGINT) AS year,
         CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(v AS DOUBLE) END AS value,
         fetched_at, 1 AS is_landed, request_id AS id, page, pos
  FROM t
  WHERE country_id IS NOT NULL AND regexp_full_match(d, '[+-]?[0-9]+(\.[0-9]+)?')
    AND TRY_CAST(d AS DOUBLE) = floor(TRY_CAST(d AS DOUBLE))
), p AS (
  SELECT payload_id, fetched_at,
         CAST(TRY_CAST(json_extract_string(body, '$[0].page') AS DOUBLE) AS INTEGER) AS page,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' AND json_type(json_extract(body, '$[1]')) = 'ARRAY'
              THEN json_extract(body, '$[1][*]') END AS recs
  FROM payloads WHERE shape = 'envelope'
), e AS (
  SELECT payload_id, fetched_at, page, unnest(range(len(recs))) AS pos, unnest(recs) AS rec FROM p
), f AS (
  SELECT payload_id, fetched_at, page, CAST(pos AS INTEGER) AS pos,
         json_extract_string(rec, '$.indicator.id') AS indicator_id,
         json_extract_string(rec, '$.country.id') AS country_id,
         regexp_replace(json_extract_string(rec, '$.date'), '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(json_extract_string(rec, '$.value'), '^\s+|\s+$', '', 'g') AS v
  FROM e
), decoded AS (
  SELECT indicator_id, upper(regexp_replace(country_id, '^\s+|\s+$', '', 'g')) AS country_id,
         CAST(TRY_CAST(d AS DOUBLE) AS BIGINT) AS year,
         CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN CAST(v AS DOUBLE) END AS value,
         fetched_at, 0 AS is_landed, payload_id AS id, page, pos
  FROM f
  WHERE regexp_full_match(d, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(d AS DOUBLE) = floor(TRY_CAST(d AS DOUBLE))
    AND TRY_CAST(d AS DOUBLE) BETWEEN 2000 AND 2025
), snapshot AS (
  SELECT indicator_id, country_id, year, value, fetched_at FROM (SELECT * FROM landed UNION ALL SELECT * FROM decoded)
  QUALIFY row_number() OVER (PARTITION BY indicator_id, country_id, year
                             ORDER BY fetched_at DESC, is_landed DESC, id DESC, page DESC, pos DESC) = 1
), tax AS (
  SELECT country_id, year, value FROM snapshot WHERE indicator_id = 'GOV.TXR.PCT'
), yearly AS (
  SELECT target_id, driver_id, CAST(year(month) AS INTEGER) AS year, avg(level) AS level_avg, avg(driver_avg) AS driver_avg
  FROM mart GROUP BY ALL
)
SELECT a.target_id, a.driver_id, a.year, a.level_avg, a.level_avg / nullif(b.level_avg, 0) - 1 AS level_change,
       a.driver_avg, a.driver_avg / nullif(b.driver_avg, 0) - 1 AS driver_change,
       upper(regexp_replace(c.country_id, '^\s+|\s+$', '', 'g')) AS country_id, x.value AS tax_to_gdp
FROM yearly a
LEFT JOIN yearly b ON b.target_id = a.target_id AND b.driver_id = a.driver_id AND b.year = a.year - 1
LEFT JOIN series_catalog c ON c.series_id = a.driver_id
LEFT JOIN tax x ON x.country_id = upper(regexp_replace(c.country_id, '^\s+|\s+$', '', 'g')) AND x.year = a.year
