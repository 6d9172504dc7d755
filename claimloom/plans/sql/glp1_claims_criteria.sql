WITH fills AS (
    SELECT DISTINCT rx_id, member_id, drug_name, fill_date, days_supply, therapy_class
    FROM pharmacy_claims JOIN formulary USING (drug_name)
    WHERE member_id IS NOT NULL AND fill_date IS NOT NULL
), starts AS (
    SELECT member_id AS starter, min(fill_date) AS first_fill_date FROM fills WHERE therapy_class = 'glp1' GROUP BY ALL
), evidence AS (
    SELECT *,
           EXISTS (FROM medical_claims
                   WHERE member_id = starter AND service_date < first_fill_date AND icd10_code LIKE 'E11%') AS has_diagnosis,
           (SELECT coalesce(sum(days_supply), 0)::BIGINT FROM fills
            WHERE member_id = starter AND fill_date < first_fill_date
              AND therapy_class = 'metformin' AND days_supply > 0) AS metformin_days,
           (SELECT result_value FROM lab_results
            WHERE member_id = starter AND result_date <= first_fill_date
              AND test_name = 'HbA1c' AND result_value IS NOT NULL
            ORDER BY result_date DESC, result_id DESC LIMIT 1) AS last_hba1c
    FROM starts
)
SELECT starter AS member_id, first_fill_date, has_diagnosis, metformin_days,
       has_diagnosis AND metformin_days >= 90 AS meets_claims_criteria,
       last_hba1c, coalesce(last_hba1c >= 7.5, false) AS meets_lab_criterion
FROM evidence
