SELECT providers.provider_id, name AS provider_name, npi, specialty, network_status, location,
       claim_id, service_date, procedure_code, claim_status, service_type
FROM providers
LEFT JOIN (FROM medical_claims WHERE year(service_date) = 2025) AS claims ON claims.provider_id = providers.provider_id
