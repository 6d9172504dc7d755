SELECT members.member_id, name AS member_name, dob AS date_of_birth, gender, plan_type, chronic_condition,
       claim_id, service_date, icd10_code, procedure_code, claim_status, service_type
FROM members
LEFT JOIN (FROM medical_claims WHERE year(service_date) = 2025) AS claims ON claims.member_id = members.member_id
