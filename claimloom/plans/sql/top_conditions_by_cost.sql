WITH approved AS (SELECT member_id, claim_id, paid_amt FROM medical_claims WHERE claim_status = 'Approved')
SELECT chronic_condition,
       sum(paid_amt)::DECIMAL(20, 2) AS total_paid_amt,
       count(DISTINCT claim_id) AS claim_count,
       count(DISTINCT member_id) AS member_count
FROM approved JOIN members USING (member_id)
GROUP BY chronic_condition
ORDER BY total_paid_amt DESC NULLS LAST, chronic_condition NULLS LAST
LIMIT 5
