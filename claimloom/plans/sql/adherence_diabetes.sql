SELECT member_id, 'adherence_diabetes' AS measure, covered_days >= 292 AS in_numerator,
       pool AS index_class, covered_days, covered_days / 365 AS pdc
FROM {{carried_supply}}
WHERE pool IN ('metformin', 'sulfonylurea', 'dpp4', 'sglt2', 'thiazolidinedione')
  AND member_id IN (SELECT member_id FROM members WHERE 2025 - year(dob) BETWEEN 18 AND 75)
QUALIFY sum(fill_count) OVER (PARTITION BY member_id) >= 2
    AND row_number() OVER (PARTITION BY member_id ORDER BY first_fill, pool) = 1
