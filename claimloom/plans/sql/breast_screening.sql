WITH claims AS (FROM {{claims_by_code_set}} WHERE service_date <= DATE '2025-12-31'),
evidence AS (
    SELECT member_id, max(service_date) AS evidence_date
    FROM claims WHERE set_name = 'mammogram' AND year(service_date) >= 2024
    GROUP BY member_id
), eligible AS (
    SELECT member_id FROM members WHERE gender = 'F' AND 2025 - year(dob) BETWEEN 50 AND 74
    INTERSECT SELECT member_id FROM {{measure_eligibility}} WHERE measurement_year = 2025 AND full_year
    EXCEPT SELECT member_id FROM claims WHERE set_name = 'mastectomy'
)
SELECT member_id, 'breast_screening' AS measure, evidence_date IS NOT NULL AS in_numerator, evidence_date
FROM eligible LEFT JOIN evidence USING (member_id)
