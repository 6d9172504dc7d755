WITH fills AS (
    SELECT member_id, fill_date,
           max(fill_date) FILTER (coalesce(gap > 60, true)) OVER (PARTITION BY member_id ORDER BY fill_date) AS first_fill_date
    FROM {{supply_by_fill_day}} WHERE therapy_class = 'glp1'
), continuing AS (
    SELECT member_id, first_fill_date, min(fill_date) AS continued_on
    FROM fills WHERE fill_date >= first_fill_date + INTERVAL 3 MONTH
    GROUP BY ALL
), results AS (
    SELECT member_id AS tested, result_id, result_date, result_value
    FROM lab_results WHERE test_name = 'HbA1c' AND result_value IS NOT NULL
), compared AS (
    SELECT *,
           (SELECT result_value FROM results WHERE tested = member_id AND result_date <= first_fill_date
            ORDER BY result_date DESC, result_id DESC LIMIT 1) AS baseline_hba1c,
           (SELECT result_value FROM results
            WHERE tested = member_id AND result_date > first_fill_date AND result_date <= continued_on
            ORDER BY result_date DESC, result_id DESC LIMIT 1) AS follow_up_hba1c
    FROM continuing
)
SELECT *, CASE WHEN baseline_hba1c IS NULL OR follow_up_hba1c IS NULL THEN 'not_tested'
               WHEN baseline_hba1c - follow_up_hba1c >= 0.5 THEN 'improved' ELSE 'not_improved' END AS outcome
FROM compared
