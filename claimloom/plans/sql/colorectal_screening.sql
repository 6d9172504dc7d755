WITH claims AS (FROM {{claims_by_code_set}} WHERE service_date <= DATE '2025-12-31'),
evidence AS (
    SELECT member_id, max(service_date) AS evidence_date
    FROM claims
    WHERE year(service_date) >= CASE set_name
        WHEN 'colonoscopy' THEN 2016
        WHEN 'sigmoidoscopy' THEN 2021
        WHEN 'ct_colonography' THEN 2021
        WHEN 'stool_dna' THEN 2023
        WHEN 'fecal_test' THEN 2025
    END
    GROUP BY member_id
), eligible AS (
    SELECT member_id FROM members WHERE 2025 - year(dob) BETWEEN 45 AND 75
    INTERSECT SELECT member_id FROM {{measure_eligibility}} WHERE measurement_year = 2025 AND full_year
    EXCEPT SELECT member_id FROM claims WHERE set_name = 'colorectal_exclusion'
)
SELECT member_id, 'colorectal_screening' AS measure, evidence_date IS NOT NULL AS in_numerator, evidence_date
FROM eligible LEFT JOIN evidence USING (member_id)
