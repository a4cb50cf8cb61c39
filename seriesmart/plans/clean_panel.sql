-- Typed yearly rows of landed panel records (copies kept), sorted by indicator, country, year.
WITH t AS (
  SELECT request_id, page, pos, indicator_id, country_id, country,
         regexp_replace(date, '^\s+|\s+$', '', 'g') AS d,
         regexp_replace(value, '^\s+|\s+$', '', 'g') AS v
  FROM panel_obs
), y AS (
  SELECT *, CASE WHEN regexp_full_match(d, '[+-]?[0-9]+(\.[0-9]+)?') AND TRY_CAST(d AS DOUBLE) = floor(TRY_CAST(d AS DOUBLE))
                 THEN CAST(CAST(d AS DOUBLE) AS BIGINT) END AS year
  FROM t
)
SELECT request_id, page, pos, indicator_id, country_id, country, year,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(v AS DOUBLE) END AS value
FROM y WHERE country_id IS NOT NULL AND year IS NOT NULL
ORDER BY indicator_id, country_id, year
