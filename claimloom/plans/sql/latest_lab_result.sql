SELECT member_id, test_name, year(result_date)::INT AS result_year, result_id, result_date, result_value,
       count(DISTINCT result_id) OVER results AS result_count
FROM lab_results
WHERE member_id IS NOT NULL AND test_name IS NOT NULL AND result_date IS NOT NULL AND result_value IS NOT NULL
WINDOW results AS (PARTITION BY member_id, test_name, year(result_date))
QUALIFY row_number() OVER (results ORDER BY result_date DESC, result_id DESC) = 1
