-- Display name of every distinct geo code of the snapshot, falling back to the code (DuckDB).
SELECT d.geo, coalesce(n.name, d.geo) AS name, n.geo IS NOT NULL AS named
FROM (SELECT DISTINCT geo FROM deaths_wide) d
LEFT JOIN geo_names n ON n.geo = d.geo
