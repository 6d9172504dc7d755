WITH cells AS (
    SELECT unnest(['provider_id', 'icd10_code', 'procedure_code']) AS dimension,
           unnest([provider_id, icd10_code, procedure_code]) AS frequent_value
    FROM medical_claims
)
SELECT dimension, frequent_value, count(*) AS row_estimate
FROM cells
WHERE frequent_value IS NOT NULL
GROUP BY ALL
HAVING 100 * count(*) >= (SELECT count(*) FROM medical_claims)
