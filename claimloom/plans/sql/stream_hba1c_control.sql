SELECT member_id, result_id, result_date, result_value,
       lead(result_value) OVER newest_first AS previous_value,
       result_value > 9.0 AS poor_control
FROM (SELECT DISTINCT * FROM lab_results)
WHERE test_name = 'HbA1c' AND member_id IS NOT NULL AND result_date IS NOT NULL AND result_value IS NOT NULL
WINDOW newest_first AS (PARTITION BY member_id ORDER BY result_date DESC, result_id DESC)
QUALIFY row_number() OVER newest_first = 1
