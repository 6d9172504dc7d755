WITH flagged AS (SELECT member_id, name, chronic_condition FROM members WHERE chronic_condition = 'Diabetes')
SELECT member_id, name, chronic_condition,
       sum(paid_amt)::DECIMAL(20, 2) AS total_pharmacy_spend,
       count(DISTINCT rx_id) AS fill_count
FROM flagged JOIN pharmacy_claims USING (member_id)
GROUP BY ALL
ORDER BY total_pharmacy_spend DESC NULLS LAST, member_id, name NULLS LAST
LIMIT 10
