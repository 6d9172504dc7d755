SELECT DISTINCT * FROM medical_claims
