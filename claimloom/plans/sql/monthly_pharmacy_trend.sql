WITH recent AS (
    SELECT date_trunc('month', fill_date)::DATE AS month, rx_id, paid_amt
    FROM pharmacy_claims
    WHERE fill_date >= DATE '2025-04-15'
)
SELECT month, sum(paid_amt)::DECIMAL(20, 2) AS total_pharmacy_spend, count(DISTINCT rx_id) AS fill_count
FROM recent
GROUP BY month
ORDER BY month
