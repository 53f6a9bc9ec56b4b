-- Trimmed geo codes of the snapshot or feed known to neither reference table (DuckDB).
WITH snap AS (
    SELECT regexp_replace(geo, '^\s+|\s+$', '', 'g') AS geo, count(*) AS n FROM deaths_wide GROUP BY 1
), fed AS (
    SELECT regexp_replace(geo, '^\s+|\s+$', '', 'g') AS geo, count(*) AS n FROM death_observations GROUP BY 1
)
SELECT coalesce(s.geo, f.geo) AS geo, s.geo IS NOT NULL AS in_snapshot, f.geo IS NOT NULL AS in_feed,
       coalesce(s.n, 0) + coalesce(f.n, 0) AS rows
FROM snap s FULL OUTER JOIN fed f ON f.geo = s.geo
WHERE coalesce(s.geo, f.geo) NOT IN (SELECT geo FROM geo_names UNION ALL SELECT geo FROM geo_regions)
