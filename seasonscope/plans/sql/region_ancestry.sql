-- Every region's chain of parents to its end: root, depth, path and status (DuckDB, recursive).
WITH RECURSIVE walk(start, country, cur, seen, path, done, root, status) AS (
    SELECT geo, country, parent, [geo], []::VARCHAR[], false, NULL::VARCHAR, NULL::VARCHAR FROM geo_regions
    UNION ALL
    SELECT w.start, w.country,
           r.parent,
           list_append(w.seen, w.cur),
           CASE WHEN w.cur IS NULL THEN w.path ELSE list_append(w.path, w.cur) END,
           true_end,
           CASE WHEN w.cur IS NOT NULL AND NOT list_contains(w.seen, w.cur) AND r.geo IS NULL THEN w.cur END,
           CASE WHEN w.cur IS NULL THEN 'end' WHEN list_contains(w.seen, w.cur) THEN 'cycle'
                WHEN r.geo IS NULL THEN 'end' END
    FROM (SELECT *, cur IS NULL OR list_contains(seen, cur) OR cur NOT IN (SELECT geo FROM geo_regions) AS true_end
          FROM walk WHERE NOT done) w
    LEFT JOIN geo_regions r ON r.geo = w.cur
)
SELECT start AS geo, root, CAST(len(path) AS INTEGER) AS depth, array_to_string(path, '/') AS path,
       CASE WHEN status = 'cycle' THEN 'cycle' WHEN root IS NOT NULL AND root = country THEN 'ok' ELSE 'orphan' END AS status
FROM walk WHERE done
