-- Covered days of 2025 per member and pool, found by using up the fills one after the other.
WITH RECURSIVE fills AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY member_id, pool ORDER BY fill_date) AS fill_no FROM {{supplied_fills}}
), used AS (
    SELECT member_id, pool, fill_no, fill_date, fill_date AS starts, fill_date + days_supply AS stops
    FROM fills WHERE fill_no = 1
    UNION ALL
    SELECT member_id, pool, fills.fill_no, fills.fill_date,
           greatest(fills.fill_date, stops), greatest(fills.fill_date, stops) + days_supply
    FROM (SELECT member_id, pool, fill_no + 1 AS fill_no, stops FROM used) JOIN fills USING (member_id, pool, fill_no)
)
SELECT member_id, pool,
       count(*) FILTER (year(fill_date) = 2025) AS fill_count,
       min(fill_date) FILTER (year(fill_date) = 2025) AS first_fill,
       sum(greatest(least(stops, DATE '2026-01-01') - greatest(starts, DATE '2025-01-01'), 0))::INT AS covered_days
FROM used
GROUP BY ALL
HAVING fill_count > 0
