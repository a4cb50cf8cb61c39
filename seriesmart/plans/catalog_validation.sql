-- One row per catalogue row and issue found before request planning.
WITH c AS (
  SELECT *, count(*) OVER (PARTITION BY lower(regexp_replace(code, '\s', '', 'g'))) AS dups FROM series_catalog
), i AS (
  SELECT series_id, 'missing_start' AS issue FROM c WHERE start_year IS NULL
  UNION ALL SELECT series_id, 'open_range' FROM c WHERE end_year IS NULL
  UNION ALL SELECT series_id, 'reversed_range' FROM c WHERE start_year > end_year
  UNION ALL SELECT series_id, 'duplicate_code' FROM c WHERE dups > 1
  UNION ALL SELECT series_id, 'unknown_country' FROM c
    WHERE country_id IS NOT NULL AND country_id NOT IN (SELECT country_id FROM countries)
  UNION ALL SELECT series_id, 'bad_target' FROM c
    WHERE target_id IS NOT NULL AND target_id NOT IN (SELECT series_id FROM series_catalog WHERE frequency = 'M')
)
SELECT series_id, issue FROM i
