SELECT service_type, icd10_code,
       sum(billed_amt)::DECIMAL(20, 2) AS total_billed_amount,
       sum(allowed_amt)::DECIMAL(20, 2) AS total_allowed_amount,
       sum(paid_amt)::DECIMAL(20, 2) AS total_paid_amount,
       (sum(paid_amt) FILTER (claim_status = 'Approved'))::DECIMAL(20, 2) AS approved_paid_amount,
       count(DISTINCT claim_id) AS claim_count,
       avg(paid_amt) AS avg_paid_per_claim
FROM medical_claims
GROUP BY ALL
