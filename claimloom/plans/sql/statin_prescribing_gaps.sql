WITH treating AS (
    SELECT member_id, provider_id
    FROM {{claims_by_code_set}}
    WHERE set_name = 'cardiovascular_disease' AND provider_id IS NOT NULL AND service_date <= DATE '2025-12-31'
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY service_date DESC, provider_id) = 1
)
SELECT provider_id, count(*) AS eligible_members, count(*) FILTER (NOT in_numerator) AS open_gaps,
       open_gaps / eligible_members AS gap_rate
FROM {{statin_use}} JOIN treating USING (member_id)
GROUP BY provider_id
