WITH days AS (
    SELECT member_id, pool, fill_date + unnest(range(days_supply))::INT AS day FROM {{supplied_fills}}
), uncarried AS (
    SELECT member_id, pool, count(DISTINCT day)::INT AS covered_days_no_carry FROM days WHERE year(day) = 2025 GROUP BY ALL
)
SELECT member_id, pool AS therapy_class, fill_count, covered_days, covered_days_no_carry,
       covered_days / 365 AS pdc, covered_days_no_carry / 365 AS pdc_no_carry
FROM {{carried_supply}} JOIN uncarried USING (member_id, pool)
WHERE pool <> 'ace_inhibitor or arb'
