WITH listed AS (
    SELECT provider_id, specialty, sum(avg_cost_per_visit) AS cost, nullif(count(avg_cost_per_visit), 0) AS costed
    FROM providers WHERE specialty IS NOT NULL GROUP BY ALL
), billing AS (
    SELECT provider_id, count(DISTINCT claim_id) AS ids, sum(paid_amt) AS paid, nullif(count(paid_amt), 0) AS priced
    FROM medical_claims WHERE claim_status = 'Approved' GROUP BY ALL
), figures AS (
    SELECT provider_id, specialty,
           (sign(cost) * (((abs(cost) * 200)::BIGINT + costed) // (2 * costed)) * 0.01)::DECIMAL(10, 2) AS benchmark_cost,
           coalesce(ids, 0) AS claim_count,
           (sign(paid) * (((abs(paid) * 200)::BIGINT + priced) // (2 * priced)) * 0.01)::DECIMAL(10, 2) AS avg_paid
    FROM listed LEFT JOIN billing USING (provider_id)
)
SELECT *,
       avg(benchmark_cost) OVER peers AS peer_benchmark_cost,
       avg(avg_paid) OVER peers AS peer_avg_paid,
       avg(claim_count) OVER peers AS peer_claim_count,
       CASE WHEN avg_paid IS NOT NULL THEN rank() OVER (peers ORDER BY avg_paid NULLS LAST) END AS cost_rank,
       rank() OVER (peers ORDER BY claim_count DESC) AS volume_rank
FROM figures
WINDOW peers AS (PARTITION BY specialty)
