SELECT 'MEMBERS' AS tbl, count(*) AS row_count FROM members
UNION ALL SELECT 'MEDICAL_CLAIMS', count(*) FROM medical_claims
UNION ALL SELECT 'PHARMACY_CLAIMS', count(*) FROM pharmacy_claims
UNION ALL SELECT 'PROVIDERS', count(*) FROM providers
