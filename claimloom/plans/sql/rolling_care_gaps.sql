WITH all_claims AS (FROM medical_claims), all_fills AS (FROM pharmacy_claims), all_results AS (FROM lab_results),
march AS (
    WITH medical_claims AS (FROM all_claims WHERE service_date <= DATE '2025-03-31'),
         pharmacy_claims AS (FROM all_fills WHERE fill_date <= DATE '2025-03-31'),
         lab_results AS (FROM all_results WHERE result_date <= DATE '2025-03-31')
    SELECT DATE '2025-03-31' AS as_of, * FROM {{measure_outcomes}}
), june AS (
    WITH medical_claims AS (FROM all_claims WHERE service_date <= DATE '2025-06-30'),
         pharmacy_claims AS (FROM all_fills WHERE fill_date <= DATE '2025-06-30'),
         lab_results AS (FROM all_results WHERE result_date <= DATE '2025-06-30')
    SELECT DATE '2025-06-30', * FROM {{measure_outcomes}}
), september AS (
    WITH medical_claims AS (FROM all_claims WHERE service_date <= DATE '2025-09-30'),
         pharmacy_claims AS (FROM all_fills WHERE fill_date <= DATE '2025-09-30'),
         lab_results AS (FROM all_results WHERE result_date <= DATE '2025-09-30')
    SELECT DATE '2025-09-30', * FROM {{measure_outcomes}}
), december AS (
    SELECT DATE '2025-12-31', * FROM {{measure_outcomes}}
)
SELECT measure, as_of, count(*) AS eligible_members, count(*) FILTER (has_gap) AS open_gaps,
       open_gaps / eligible_members AS gap_rate
FROM (FROM march UNION ALL FROM june UNION ALL FROM september UNION ALL FROM december)
GROUP BY measure, as_of
