WITH evidence AS (
    SELECT member_id, max(fill_date) AS evidence_date
    FROM pharmacy_claims JOIN formulary USING (drug_name)
    WHERE therapy_class IN ('statin_generic', 'statin_potent', 'statin_brand') AND year(fill_date) = 2025
    GROUP BY member_id
), eligible AS (
    SELECT member_id FROM members WHERE 2025 - year(dob) BETWEEN 21 AND 75
    INTERSECT SELECT member_id FROM {{measure_eligibility}} WHERE measurement_year = 2025 AND full_year
    INTERSECT SELECT member_id FROM {{code_set_cohort}} WHERE set_name = 'cardiovascular_disease'
)
SELECT member_id, 'statin_use' AS measure, evidence_date IS NOT NULL AS in_numerator, evidence_date
FROM eligible LEFT JOIN evidence USING (member_id)
