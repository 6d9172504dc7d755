WITH belonging AS (
    SELECT DISTINCT member_id, plan_type, chronic_condition,
           dense_rank() OVER (ORDER BY plan_type, chronic_condition) AS combination
    FROM members
), medical AS (
    SELECT combination, sum(paid_amt)::DECIMAL(20, 2) AS total_paid_amount, count(DISTINCT claim_id) AS claim_count
    FROM belonging LEFT JOIN medical_claims USING (member_id) GROUP BY ALL
), pharmacy AS (
    SELECT combination, sum(paid_amt)::DECIMAL(20, 2) AS total_pharmacy_spend, count(DISTINCT rx_id) AS rx_count
    FROM belonging LEFT JOIN pharmacy_claims USING (member_id) GROUP BY ALL
)
SELECT plan_type, chronic_condition, count(*) AS member_count,
       total_paid_amount, claim_count, total_pharmacy_spend, rx_count
FROM belonging JOIN medical USING (combination) JOIN pharmacy USING (combination)
GROUP BY ALL
