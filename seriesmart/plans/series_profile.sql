-- Per landed daily series: volume, copies, bad dates and values, clean span, revised dates.
WITH parsed AS (
  SELECT series_id, request_id, pos,
         CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM daily_obs
), records AS (
  SELECT DISTINCT series_id, request_id, pos, date, value FROM parsed
), vol AS (
  SELECT series_id, count(*) AS rows FROM daily_obs GROUP BY series_id
), rec AS (
  SELECT series_id, count(*) AS records, count(DISTINCT request_id) AS requests,
         count(*) FILTER (WHERE date IS NULL) AS bad_dates,
         count(*) FILTER (WHERE date IS NOT NULL AND value IS NULL) AS bad_values
  FROM records GROUP BY series_id
), dates AS (
  SELECT series_id, date, count(DISTINCT value) AS nv FROM records
  WHERE date IS NOT NULL AND value IS NOT NULL GROUP BY ALL
), ds AS (
  SELECT series_id, count(*) AS dates, min(date) AS first_date, max(date) AS last_date,
         count(*) FILTER (WHERE nv >= 2) AS revised_dates
  FROM dates GROUP BY series_id
)
SELECT v.series_id, v.rows, r.records, r.requests, r.bad_dates, r.bad_values,
       coalesce(d.dates, 0) AS dates, d.first_date, d.last_date, coalesce(d.revised_dates, 0) AS revised_dates
FROM vol v JOIN rec r USING (series_id) LEFT JOIN ds d USING (series_id)
