WITH billed AS (
    SELECT member_id, provider_id, service_date, procedure_code, claim_id, coalesce(max(paid_amt), 0) AS amount
    FROM medical_claims
    WHERE claim_status = 'Approved' AND member_id IS NOT NULL AND provider_id IS NOT NULL
      AND service_date IS NOT NULL AND procedure_code IS NOT NULL
    GROUP BY ALL
), marked AS (
    SELECT *, min(claim_id) OVER (PARTITION BY member_id, provider_id, service_date, procedure_code) AS first_claim_id
    FROM billed
)
SELECT member_id, provider_id, service_date, procedure_code, count(*) AS claim_count, first_claim_id,
       (sum(amount) FILTER (claim_id <> first_claim_id))::DECIMAL(20, 2) AS excess_paid
FROM marked
GROUP BY ALL
HAVING count(*) > 1
