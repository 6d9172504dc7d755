WITH cells AS (
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * RENAME (name AS member_name, dob AS date_of_birth) FROM members
    )) ON COLUMNS(*) INTO NAME dimension VALUE sample_value)
    UNION ALL
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT claim_id, service_date, icd10_code, procedure_code, claim_status, service_type FROM medical_claims
    )) ON COLUMNS(*))
    UNION ALL
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT rx_id, drug_name, ndc_code, drug_class, days_supply, fill_date FROM pharmacy_claims
    )) ON COLUMNS(*))
    UNION ALL
    FROM (UNPIVOT (
        SELECT provider_id, name AS provider_name, specialty, npi, network_status, location FROM providers
    ) ON COLUMNS(*))
)
SELECT dimension,
       (row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, sample_value))::INT AS rank,
       sample_value,
       count(*) AS row_count,
       count(*) OVER (PARTITION BY dimension) AS distinct_values
FROM cells
GROUP BY dimension, sample_value
QUALIFY rank <= 10
