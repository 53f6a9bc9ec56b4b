-- Regions of one country whose names coincide after NFC, white space trimming and collapsing, lower case (DuckDB).
SELECT country, name_key, count(*) AS regions, string_agg(geo, ',' ORDER BY geo) AS geos
FROM (
    SELECT country, geo, lower(regexp_replace(trim(nfc_normalize(name)), '\s+', ' ', 'g')) AS name_key
    FROM geo_regions
)
GROUP BY country, name_key
HAVING count(*) >= 2
