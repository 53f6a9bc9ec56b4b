-- Reference date, ISO Monday, months and seasons of every week column of the snapshot (DuckDB).
WITH cols AS (
    SELECT column_name AS col FROM (DESCRIBE deaths_wide) WHERE column_name NOT IN ('freq', 'sex', 'unit', 'geo')
), weeks AS (
    SELECT substr(col, 2, 4) || '-W' || substr(col, 7, 2) AS week,
           CAST(substr(col, 2, 4) AS INTEGER) AS year,
           CAST(substr(col, 7, 2) AS INTEGER) AS week_num
    FROM cols
), dated AS (
    SELECT *,
           CAST(make_date(year, 1, 1) + 7 * (week_num - 1) AS DATE) AS ref_date,
           CASE WHEN week_num BETWEEN 1 AND CAST(strftime(make_date(year, 12, 28), '%V') AS INTEGER)
                THEN CAST(make_date(year, 1, 4) - CAST(isodow(make_date(year, 1, 4)) - 1 AS INTEGER) + 7 * (week_num - 1) AS DATE)
           END AS iso_monday
    FROM weeks
)
SELECT week, year, week_num, ref_date, month(ref_date) AS ref_month,
       CASE WHEN month(ref_date) IN (12, 1, 2) THEN 'Winter' WHEN month(ref_date) IN (3, 4, 5) THEN 'Spring'
            WHEN month(ref_date) IN (6, 7, 8) THEN 'Summer' ELSE 'Autumn' END AS ref_season,
       iso_monday, month(iso_monday) AS iso_month,
       month(ref_date) <> month(iso_monday) AS moved
FROM dated
