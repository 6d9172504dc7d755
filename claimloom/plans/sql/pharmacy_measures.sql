SELECT drug_class, drug_name,
       sum(paid_amt)::DECIMAL(20, 2) AS total_pharmacy_spend,
       count(DISTINCT rx_id) AS rx_count,
       avg(days_supply) AS avg_days_supply,
       avg(paid_amt) AS avg_pharmacy_cost_per_fill
FROM pharmacy_claims
GROUP BY ALL
