WITH retail AS (
    SELECT DISTINCT rx_id, member_id, drug_name, fill_date
    FROM pharmacy_claims JOIN formulary USING (drug_name)
    WHERE maintenance AND days_supply BETWEEN 1 AND 30 AND member_id IS NOT NULL AND fill_date IS NOT NULL
)
SELECT *, (row_number() OVER (PARTITION BY member_id, drug_name ORDER BY fill_date, rx_id))::INT AS retail_fill_no,
       retail_fill_no >= 3 AS violation
FROM retail
