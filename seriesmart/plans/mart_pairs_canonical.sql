-- Mart pairs by canonical series, with the number of registered pairs behind each.
WITH c AS (SELECT *, lower(regexp_replace(code, '\s', '', 'g')) AS k FROM series_catalog
), ids AS (
  SELECT series_id,
         coalesce(min(series_id) FILTER (WHERE active) OVER (PARTITION BY k), min(series_id) OVER (PARTITION BY k)) AS canonical_id
  FROM c
)
SELECT coalesce(t.canonical_id, p.target_id) AS target_id, d.canonical_id AS driver_id, count(*) AS registrations
FROM series_catalog p JOIN ids d ON d.series_id = p.series_id LEFT JOIN ids t ON t.series_id = p.target_id
WHERE p.target_id IS NOT NULL AND p.series_id IN (SELECT series_id FROM daily_obs)
GROUP BY ALL
