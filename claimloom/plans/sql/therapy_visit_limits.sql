WITH visits AS (
    SELECT DISTINCT member_id, set_name AS therapy_type, service_date
    FROM {{approved_claims_by_code_set}}
    WHERE set_name IN ('physical_therapy', 'occupational_therapy', 'speech_therapy')
)
SELECT *,
       (row_number() OVER (PARTITION BY member_id, therapy_type, year(service_date) ORDER BY service_date))::INT AS visit_no,
       visit_no >= 13 AS needs_authorization,
       visit_no >= 31 AS over_limit
FROM visits
