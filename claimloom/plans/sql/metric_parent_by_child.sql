WITH claims AS (SELECT *, dense_rank() OVER (ORDER BY service_type, claim_status) AS combination FROM medical_claims),
patients AS (
    SELECT combination, service_type, claim_status,
           count(DISTINCT members.member_id) AS member_count,
           count(DISTINCT members.member_id) FILTER (enrollment_end IS NULL) AS active_member_count
    FROM claims LEFT JOIN members ON members.member_id = claims.member_id
    GROUP BY ALL
), billers AS (
    SELECT combination, count(DISTINCT providers.provider_id) AS provider_count, avg(avg_cost_per_visit) AS avg_cost_benchmark
    FROM (SELECT DISTINCT combination, provider_id FROM claims) AS seen
    LEFT JOIN providers ON providers.provider_id = seen.provider_id
    GROUP BY ALL
)
SELECT * EXCLUDE (combination) FROM patients JOIN billers USING (combination)
