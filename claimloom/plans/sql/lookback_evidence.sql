SELECT member_id, set_name, max(service_date) AS last_service_date, count(DISTINCT service_date) AS service_days
FROM {{claims_by_code_set}}
WHERE member_id IS NOT NULL
  AND service_date <= DATE '2025-12-31'
  AND service_date >= DATE '2026-01-01' - to_months(lookback_months)
GROUP BY ALL
