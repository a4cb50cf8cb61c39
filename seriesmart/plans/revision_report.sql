-- Daily observations whose valid value changed between landed fetches.
WITH parsed AS (
  SELECT series_id, request_id, pos, fetched_at,
         CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM daily_obs
), valid AS (
  SELECT * FROM parsed WHERE date IS NOT NULL AND value IS NOT NULL
), ranked AS (
  SELECT *,
    row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at, request_id, pos) AS rf,
    row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, request_id DESC, pos DESC) AS rl,
    count(DISTINCT value) OVER (PARTITION BY series_id, date) AS versions
  FROM valid
)
SELECT f.series_id, f.date, f.value AS first_value, l.value AS last_value, f.versions,
       f.fetched_at AS first_fetched_at, l.fetched_at AS last_fetched_at,
       l.value / nullif(f.value, 0) - 1 AS change
FROM ranked f JOIN ranked l ON l.series_id = f.series_id AND l.date = f.date AND l.rl = 1
WHERE f.rf = 1 AND f.versions >= 2
