WITH coded AS (SELECT DISTINCT icd10_code, procedure_code, set_name FROM {{claims_by_code_set}}),
claims AS (
    SELECT *,
           EXISTS (FROM providers p WHERE p.provider_id = c.provider_id AND network_status = 'In-Network') AS in_network,
           EXISTS (FROM providers p WHERE p.provider_id = c.provider_id
                                      AND specialty NOT IN ('Family Medicine', 'Internal Medicine')) AS by_specialist,
           (SELECT list(set_name) FROM coded
            WHERE coded.icd10_code IS NOT DISTINCT FROM c.icd10_code
              AND coded.procedure_code IS NOT DISTINCT FROM c.procedure_code) AS sets
    FROM medical_claims c
    WHERE claim_status = 'Approved' AND member_id IS NOT NULL AND service_date IS NOT NULL
), visits AS (
    SELECT DISTINCT member_id, service_date, provider_id,
           CASE
               WHEN service_type = 'ER' THEN 'emergency'
               WHEN service_type = 'Preventive' AND in_network THEN 'preventive'
               WHEN list_contains(sets, 'mental_health_visit') THEN 'mental_health'
               WHEN list_contains(sets, 'physical_therapy') THEN 'physical_therapy'
               WHEN service_type = 'Office Visit' AND by_specialist THEN 'specialist'
           END AS benefit,
           in_network
    FROM claims
)
SELECT *,
       CASE benefit WHEN 'emergency' THEN 250 WHEN 'preventive' THEN 0 WHEN 'mental_health' THEN 30 ELSE 40
       END::DECIMAL(10, 2) AS copay
FROM visits
WHERE benefit IS NOT NULL
