-- Monthly means with a row for every calendar month, and changes counted in rows and in calendar months.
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
), monthly AS (
  SELECT series_id, CAST(date_trunc('month', date) AS DATE) AS month,
         year(date) * 12 + month(date) AS idx, avg(value) AS avg
  FROM clean GROUP BY ALL
), by_rows AS (
  SELECT *, avg / nullif(lag(avg, 1) OVER w, 0) - 1 AS mom, avg / nullif(lag(avg, 12) OVER w, 0) - 1 AS yoy
  FROM monthly WINDOW w AS (PARTITION BY series_id ORDER BY idx)
), spine AS (
  SELECT series_id, unnest(range(min(idx), max(idx) + 1)) AS idx FROM monthly GROUP BY series_id
)
SELECT s.series_id, make_date(CAST((s.idx - 1) // 12 AS INTEGER), CAST((s.idx - 1) % 12 + 1 AS INTEGER), 1) AS month,
       m.avg, m.mom, m.yoy, m.avg / nullif(p1.avg, 0) - 1 AS mom_calendar, m.avg / nullif(p12.avg, 0) - 1 AS yoy_calendar
FROM spine s
LEFT JOIN by_rows m ON m.series_id = s.series_id AND m.idx = s.idx
LEFT JOIN monthly p1 ON p1.series_id = m.series_id AND p1.idx = m.idx - 1
LEFT JOIN monthly p12 ON p12.series_id = m.series_id AND p12.idx = m.idx - 12
