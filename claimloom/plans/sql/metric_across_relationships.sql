SELECT plan_type, specialty,
       sum(paid_amt)::DECIMAL(20, 2) AS total_paid_amount,
       sum(allowed_amt)::DECIMAL(20, 2) AS total_allowed_amount,
       count(DISTINCT claim_id) AS claim_count,
       avg(paid_amt) AS avg_paid_per_claim
FROM medical_claims
JOIN (SELECT DISTINCT member_id, plan_type FROM members) USING (member_id)
JOIN (SELECT DISTINCT provider_id, specialty FROM providers WHERE network_status = 'In-Network') USING (provider_id)
WHERE claim_status = 'Approved' AND year(service_date) = 2025
GROUP BY ALL
