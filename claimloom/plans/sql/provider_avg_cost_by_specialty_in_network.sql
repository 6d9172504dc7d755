WITH specialties AS (
    SELECT specialty, sum(paid_amt) AS paid, count(paid_amt) AS priced,
           count(DISTINCT claim_id) AS claim_count, count(DISTINCT provider_id) AS provider_count
    FROM medical_claims JOIN providers USING (provider_id)
    WHERE claim_status = 'Approved' AND network_status = 'In-Network'
    GROUP BY specialty
)
SELECT specialty,
       (sign(paid) * (((abs(paid) * 200)::BIGINT + priced) // (2 * priced)) * 0.01)::DECIMAL(10, 2) AS avg_paid_per_claim,
       claim_count,
       provider_count
FROM specialties
ORDER BY avg_paid_per_claim DESC NULLS LAST, specialty NULLS LAST
