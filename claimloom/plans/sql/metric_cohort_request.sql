WITH cohort AS (
    SELECT DISTINCT member_id, plan_type FROM members
    SEMI JOIN (FROM pharmacy_claims WHERE drug_class = 'Diabetes') USING (member_id)
    ANTI JOIN (FROM medical_claims WHERE service_type = 'Preventive' AND service_date >= '2025-04-15') USING (member_id)
    WHERE enrollment_end IS NULL
), medical AS (SELECT member_id, sum(paid_amt) AS paid, sum(billed_amt) AS billed FROM medical_claims GROUP BY ALL),
pharmacy AS (SELECT member_id, sum(paid_amt) AS spend FROM pharmacy_claims GROUP BY ALL)
SELECT plan_type, count(*) AS member_count, sum(paid)::DECIMAL(20, 2) AS total_paid_amount,
       sum(billed)::DECIMAL(20, 2) AS total_billed_amount, sum(spend)::DECIMAL(20, 2) AS total_pharmacy_spend
FROM cohort LEFT JOIN medical USING (member_id) LEFT JOIN pharmacy USING (member_id)
GROUP BY plan_type
