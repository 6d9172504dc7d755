WITH claims AS (FROM {{claims_by_code_set}} WHERE service_date <= DATE '2025-12-31'),
eye_doctors AS (SELECT provider_id FROM providers WHERE specialty IN ('Ophthalmology', 'Optometry')),
evidence AS (
    SELECT member_id, max(service_date) AS evidence_date
    FROM claims
    WHERE year(service_date) = 2025
      AND (set_name = 'retinal_photo' OR (set_name = 'eye_exam' AND provider_id IN (FROM eye_doctors)))
    GROUP BY member_id
), eligible AS (
    SELECT member_id FROM members WHERE 2025 - year(dob) BETWEEN 18 AND 75
    INTERSECT SELECT member_id FROM {{measure_eligibility}} WHERE measurement_year = 2025 AND eleven_months
    INTERSECT SELECT member_id FROM claims WHERE set_name = 'diabetes'
)
SELECT member_id, 'diabetes_eye_exam' AS measure, evidence_date IS NOT NULL AS in_numerator, evidence_date
FROM eligible LEFT JOIN evidence USING (member_id)
