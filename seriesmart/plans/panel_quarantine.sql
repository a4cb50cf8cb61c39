-- Distinct landed panel records that cleaning drops or NULLs, with the reason.
WITH recs AS (
  SELECT DISTINCT request_id, page, pos, indicator_id, country_id, date, value FROM panel_obs
), r AS (
  SELECT *, CASE
    WHEN country_id IS NULL THEN 'no_country'
    WHEN NOT coalesce(regexp_full_match(regexp_replace(date, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?'), false)
      OR TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DOUBLE) <> floor(TRY_CAST(regexp_replace(date, '^\s+|\s+$', '', 'g') AS DOUBLE))
      THEN 'bad_year'
    WHEN value IS NOT NULL AND NOT regexp_full_match(regexp_replace(value, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
      THEN 'bad_value' END AS reason
  FROM recs
)
SELECT request_id, page, pos, indicator_id, country_id, date, value, reason FROM r WHERE reason IS NOT NULL
