-- Latest-value daily table: most recently fetched valid value per date, fetch span, versions.
WITH parsed AS (
  SELECT series_id, request_id, pos, fetched_at,
         CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM daily_obs
), v AS (SELECT * FROM parsed WHERE date IS NOT NULL AND value IS NOT NULL)
, agg AS (
  SELECT series_id, date, min(fetched_at) AS first_fetched_at, max(fetched_at) AS last_fetched_at,
         count(DISTINCT value) AS versions
  FROM v GROUP BY series_id, date
), latest AS (
  SELECT series_id, date, value FROM v
  QUALIFY row_number() OVER (PARTITION BY series_id, date ORDER BY fetched_at DESC, request_id DESC, pos DESC) = 1
)
SELECT l.series_id, l.date, l.value, a.first_fetched_at, a.last_fetched_at, a.versions
FROM latest l JOIN agg a USING (series_id, date)
