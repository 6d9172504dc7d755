WITH placed AS (
    SELECT *, max(fill_date) FILTER (coalesce(gap > 0, true))
              OVER (PARTITION BY member_id, therapy_class ORDER BY fill_date) AS start_date
    FROM {{supply_by_fill_day}} WHERE fill_date <= DATE '2026-04-15'
)
SELECT member_id, therapy_class, start_date,
       CASE WHEN sum(supply) - 1 <= DATE '2026-04-15' - start_date THEN start_date + (sum(supply) - 1)::INT END AS end_date,
       sum(fills)::BIGINT AS fill_count,
       sum(supply)::BIGINT AS supply_days,
       (max(gap) FILTER (gap > 0))::INT AS gap_days,
       therapy_class = 'opioid' AND supply_days > 7 AS long_opioid_course
FROM placed
GROUP BY member_id, therapy_class, start_date
