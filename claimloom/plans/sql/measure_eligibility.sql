WITH days AS (
    SELECT range::DATE AS day FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 DAY)
), months AS (
    SELECT member_id, year(day) AS measurement_year, last_day(day) AS month_end, count(DISTINCT day) AS covered
    FROM members JOIN days ON day >= enrollment_start AND day <= coalesce(enrollment_end, DATE '9999-12-31')
    GROUP BY ALL
), full_months AS (
    FROM months WHERE covered = dayofmonth(month_end)
), member_years AS (
    SELECT member_id, min(dob) AS dob, unnest([2023, 2024, 2025]) AS measurement_year FROM members GROUP BY member_id
)
SELECT member_id, measurement_year::INT AS measurement_year, (measurement_year - year(dob))::INT AS age,
       count(month_end)::INT AS months_enrolled,
       count(month_end) = 12 AS full_year,
       count(month_end) >= 11 AS eleven_months
FROM member_years LEFT JOIN full_months USING (member_id, measurement_year)
GROUP BY member_id, measurement_year, dob
