SELECT date_trunc('quarter', service_date)::DATE AS service_date_quarter,
       count(DISTINCT member_id) FILTER (member_id IN (SELECT member_id FROM members)) AS member_count,
       count(DISTINCT provider_id) FILTER (provider_id IN (SELECT provider_id FROM providers)) AS provider_count,
       count(DISTINCT claim_id) AS claim_count,
       sum(paid_amt)::DECIMAL(20, 2) AS total_paid_amount
FROM medical_claims
WHERE claim_status = 'Approved'
GROUP BY service_date_quarter
ORDER BY service_date_quarter NULLS LAST
