-- Per landed daily response: records, winning values, values no other response has, and mart rows that rest on it.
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
         avg / nullif(lag(avg, 12) OVER w, 0) - 1 AS yoy,
         lag(month, 1) OVER w AS month1, lag(month, 12) OVER w AS month12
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
), used AS (
  SELECT p.target_id, p.driver_id, t.month, d.month AS m0, CASE WHEN d.mom IS NOT NULL THEN d.month END AS m,
         CASE WHEN d.mom IS NOT NULL THEN d.month1 END AS m1, CASE WHEN d.yoy IS NOT NULL THEN d.month12 END AS m12
  FROM pairs p JOIN ir t ON t.series_id = p.target_id
  LEFT JOIN dm d ON d.series_id = p.driver_id AND d.month = t.month
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY target_id, driver_id ORDER BY month) AS i FROM used
), rests AS (
  SELECT target_id, driver_id, month, unnest([m0, m1, m12]) AS source FROM numbered
  UNION
  SELECT a.target_id, a.driver_id, a.month, unnest([b.m, b.m1]) FROM numbered a JOIN numbered b
  ON a.target_id = b.target_id AND a.driver_id = b.driver_id AND a.i - b.i IN (1, 3, 6, 12)
), valid AS (
  SELECT * FROM parsed WHERE date IS NOT NULL AND value IS NOT NULL
), won AS (
  SELECT series_id, date, arg_min(request_id, (fetched_at, request_id, pos)) AS request_id, count(DISTINCT request_id) AS holders
  FROM valid GROUP BY series_id, date
), reach AS (
  SELECT w.series_id, w.request_id, count(DISTINCT (r.target_id, r.month)) AS mart_rows
  FROM won w JOIN rests r ON r.driver_id = w.series_id AND r.source = date_trunc('month', w.date)
  WHERE w.date BETWEEN DATE '2010-01-01' AND DATE '2025-12-31' GROUP BY ALL
), counted AS (
  SELECT series_id, request_id, count(*) AS winning_values, count(*) FILTER (WHERE holders = 1) AS sole_values FROM won GROUP BY ALL
), landed AS (
  SELECT series_id, request_id, count(DISTINCT pos) AS records FROM daily_obs GROUP BY ALL
)
SELECT l.series_id, l.request_id, records, coalesce(winning_values, 0) AS winning_values,
       coalesce(sole_values, 0) AS sole_values, coalesce(mart_rows, 0) AS mart_rows
FROM landed l LEFT JOIN counted USING (series_id, request_id) LEFT JOIN reach USING (series_id, request_id)
