-- Canonical id per catalogue row: codes equal without white space and case.
WITH c AS (SELECT *, lower(regexp_replace(code, '\s', '', 'g')) AS k FROM series_catalog)
SELECT series_id,
       coalesce(min(series_id) FILTER (WHERE active) OVER (PARTITION BY k), min(series_id) OVER (PARTITION BY k)) AS canonical_id,
       count(*) OVER (PARTITION BY k) AS members
FROM c
