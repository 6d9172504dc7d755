SELECT member_id, drug_name, count(DISTINCT rx_id) AS fill_count,
       sum(paid_amt)::DECIMAL(20, 2) AS total_paid, max(fill_date) AS last_fill_date
FROM pharmacy_claims ANTI JOIN formulary USING (drug_name)
WHERE member_id IS NOT NULL AND drug_name IS NOT NULL
GROUP BY ALL
