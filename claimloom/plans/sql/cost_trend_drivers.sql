WITH paid AS (
    SELECT 'medical' AS source, service_type AS category, procedure_code AS item, year(service_date) AS year, paid_amt
    FROM medical_claims WHERE claim_status = 'Approved' AND paid_amt > 0
    UNION ALL
    SELECT 'pharmacy', drug_class, drug_name, year(fill_date), paid_amt FROM pharmacy_claims WHERE paid_amt > 0
), priced AS (
    SELECT *, avg(paid_amt) FILTER (year = 2024) OVER (PARTITION BY source, category, item) AS prior_mean FROM paid
), exposure AS (
    SELECT sum(member_count) FILTER (year(month) = 2025) / sum(member_count) FILTER (year(month) = 2024) AS growth
    FROM {{cost_per_member_month}}
)
SELECT source, category,
       (sum(paid_amt) FILTER (year = 2024))::DECIMAL(20, 2) AS prior_paid,
       (sum(paid_amt) FILTER (year = 2025))::DECIMAL(20, 2) AS current_paid,
       current_paid::DOUBLE / prior_paid::DOUBLE / any_value(growth) AS cost_factor,
       count(*) FILTER (year = 2025) / nullif(count(*) FILTER (year = 2024), 0) / any_value(growth) AS use_factor,
       (sum(paid_amt) FILTER (year = 2025 AND prior_mean IS NOT NULL))::DOUBLE
           / sum(prior_mean) FILTER (year = 2025) AS price_factor,
       cost_factor / (use_factor * price_factor) AS mix_factor
FROM priced, exposure
GROUP BY source, category
HAVING prior_paid IS NOT NULL AND current_paid IS NOT NULL
