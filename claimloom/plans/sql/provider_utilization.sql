WITH billing AS (
    SELECT provider_id,
           count(DISTINCT claim_id) AS claim_count,
           count(DISTINCT claim_id) FILTER (claim_status = 'Denied') AS denied_count,
           count(DISTINCT member_id) AS patient_count,
           sum(billed_amt)::DECIMAL(20, 2) AS total_billed_amount,
           sum(paid_amt)::DECIMAL(20, 2) AS total_paid_amount
    FROM (SELECT DISTINCT provider_id FROM providers) LEFT JOIN medical_claims USING (provider_id)
    GROUP BY provider_id
)
SELECT *, (SELECT count(DISTINCT rx_id) FROM pharmacy_claims WHERE prescriber_id = provider_id) AS rx_count
FROM billing
