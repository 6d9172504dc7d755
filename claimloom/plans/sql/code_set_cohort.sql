SELECT set_name, member_id,
       min(service_date) AS first_date, max(service_date) AS last_date, count(DISTINCT claim_id) AS claim_count
FROM {{claims_by_code_set}}
WHERE set_name IN ('diabetes', 'hypertension', 'cardiovascular_disease', 'colorectal_exclusion', 'mastectomy')
  AND service_date <= DATE '2025-12-31'
  AND member_id IN (SELECT member_id FROM members)
GROUP BY ALL
