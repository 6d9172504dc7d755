SELECT date_trunc('month', service_date)::DATE AS month, service_type, claim_status,
       count(*) AS row_count,
       sum(billed_amt)::DECIMAL(20, 2) AS total_billed_amount,
       sum(paid_amt)::DECIMAL(20, 2) AS total_paid_amount
FROM medical_claims
GROUP BY ALL
