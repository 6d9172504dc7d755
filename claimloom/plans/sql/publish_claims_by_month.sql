SELECT date_trunc('month', service_date)::DATE AS month,
       count(*) AS row_count,
       count(DISTINCT claim_id) AS claim_count,
       sum(paid_amt)::DECIMAL(20, 2) AS total_paid_amount
FROM medical_claims
WHERE service_date >= DATE '2025-04-15'
GROUP BY ALL
