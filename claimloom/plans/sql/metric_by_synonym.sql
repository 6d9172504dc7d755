WITH measures (measure_name, figure) AS (
    SELECT 'member_count', count(DISTINCT member_id)::DOUBLE FROM members
    UNION ALL SELECT 'active_member_count', count(DISTINCT member_id) FROM members WHERE enrollment_end IS NULL
    UNION ALL SELECT 'total_billed_amount', sum(billed_amt) FROM medical_claims
    UNION ALL SELECT 'total_allowed_amount', sum(allowed_amt) FROM medical_claims
    UNION ALL SELECT 'total_paid_amount', sum(paid_amt) FROM medical_claims
    UNION ALL SELECT 'claim_count', count(DISTINCT claim_id) FROM medical_claims
    UNION ALL SELECT 'avg_paid_per_claim', avg(paid_amt) FROM medical_claims
    UNION ALL SELECT 'total_pharmacy_spend', sum(paid_amt) FROM pharmacy_claims
    UNION ALL SELECT 'rx_count', count(DISTINCT rx_id) FROM pharmacy_claims
    UNION ALL SELECT 'avg_days_supply', avg(days_supply) FROM pharmacy_claims
    UNION ALL SELECT 'avg_pharmacy_cost_per_fill', avg(paid_amt) FROM pharmacy_claims
    UNION ALL SELECT 'provider_count', count(DISTINCT provider_id) FROM providers
    UNION ALL SELECT 'avg_cost_benchmark', avg(avg_cost_per_visit) FROM providers
), terms AS (
    SELECT trim(lower(term), ' ') AS term, measure_name FROM measure_terms SEMI JOIN measures USING (measure_name)
), meanings AS (
    SELECT DISTINCT term, if(term IN (SELECT measure_name FROM measures), term, measure_name) AS measure_name FROM terms
)
SELECT term,
       string_agg(measure_name, ',' ORDER BY measure_name) AS candidates,
       count(*) > 1 AS ambiguous,
       CASE WHEN count(*) = 1 THEN min(figure) END AS measure_value
FROM meanings JOIN measures USING (measure_name)
GROUP BY term
