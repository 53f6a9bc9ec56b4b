-- Declared against delivered rows per release (DuckDB).
WITH delivered AS (
    SELECT release_id, count(*) AS actual_rows,
           count(*) FILTER (WHERE first_copy) AS distinct_rows
    FROM (SELECT release_id,
                 row_number() OVER (PARTITION BY release_id, last_update, freq, sex, unit, geo, time_period, obs_value, obs_flag) = 1 AS first_copy
          FROM death_observations)
    GROUP BY release_id
)
SELECT coalesce(r.release_id, d.release_id) AS release_id, r.file_name, r.declared_rows,
       coalesce(d.actual_rows, 0) AS actual_rows, coalesce(d.distinct_rows, 0) AS distinct_rows,
       CASE WHEN r.release_id IS NULL THEN 'unknown_release'
            WHEN coalesce(d.actual_rows, 0) = 0 THEN 'missing'
            WHEN r.declared_rows IS NULL THEN 'undeclared'
            WHEN r.declared_rows = d.actual_rows THEN 'match' ELSE 'mismatch' END AS status
FROM data_releases r FULL OUTER JOIN delivered d ON d.release_id = r.release_id
