WITH days AS (
    SELECT member_id, procedure_code, service_date, sum(coalesce(allowed_amt, 0))::DECIMAL(20, 2) AS day_cost
    FROM {{approved_claims_by_code_set}}
    WHERE set_name = 'equipment' AND procedure_code IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (sum(day_cost) OVER (PARTITION BY member_id, procedure_code ORDER BY service_date))::DECIMAL(20, 2) AS cumulative_cost,
       day_cost > 500 OR cumulative_cost > 500 AS needs_authorization
FROM days
