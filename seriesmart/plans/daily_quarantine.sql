-- Rejected landed daily records (distinct request_id, pos) with the first reason that applies.
WITH recs AS (
  SELECT DISTINCT request_id, pos, series_id, data, valor, fetched_at FROM daily_obs
), r AS (
  SELECT *,
    CASE WHEN NOT coalesce(regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}'), false)
              OR try_strptime(data, '%d/%m/%Y') IS NULL THEN 'bad_date'
         WHEN NOT coalesce(regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?'), false)
              THEN 'bad_value' END AS reason
  FROM recs
)
SELECT request_id, pos, series_id, data, valor, fetched_at, reason FROM r WHERE reason IS NOT NULL
