SELECT member_id, 'hba1c_poor_control' AS measure, result_value > 9.0 AS in_numerator, result_date, result_value
FROM {{latest_lab_result}}
WHERE test_name = 'HbA1c' AND result_year = 2025
  AND member_id IN (SELECT member_id FROM members WHERE 2025 - year(dob) BETWEEN 18 AND 75)
  AND member_id IN (SELECT member_id FROM {{code_set_cohort}} WHERE set_name = 'diabetes')
