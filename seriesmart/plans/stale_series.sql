-- Active daily series whose clean data ends more than 30 days before 2025-12-31, or is absent.
WITH parsed AS (
  SELECT series_id,
         CASE WHEN regexp_full_match(data, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(data, '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(valor, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN CAST(regexp_replace(valor, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value
  FROM daily_obs
), p AS (
  SELECT series_id,
         CASE WHEN json_valid(body) AND json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END AS elems
  FROM payloads WHERE shape = 'records'
), e AS (
  SELECT series_id, unnest(elems) AS el FROM p
  WHERE elems IS NOT NULL AND len(list_filter(elems, lambda x: json_type(x) NOT IN ('OBJECT', 'NULL'))) = 0
), b AS (
  SELECT series_id,
         CASE WHEN regexp_full_match(json_extract_string(el, '$.data'), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN CAST(try_strptime(json_extract_string(el, '$.data'), '%d/%m/%Y') AS DATE) END AS date,
         CASE WHEN regexp_full_match(regexp_replace(json_extract_string(el, '$.valor'), '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN 1.0 END AS value
  FROM e
), last AS (
  SELECT series_id, max(date) AS last_date FROM (
    SELECT series_id, date FROM parsed WHERE date IS NOT NULL AND value IS NOT NULL
    UNION ALL SELECT series_id, date FROM b WHERE date IS NOT NULL AND value IS NOT NULL
  ) GROUP BY series_id
)
SELECT c.series_id, l.last_date, CAST(DATE '2025-12-31' - l.last_date AS INTEGER) AS days_behind
FROM series_catalog c LEFT JOIN last l USING (series_id)
WHERE c.active AND c.shape = 'records' AND (l.last_date IS NULL OR DATE '2025-12-31' - l.last_date > 30)
