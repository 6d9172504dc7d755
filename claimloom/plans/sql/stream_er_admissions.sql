SELECT DISTINCT member_id, visit.service_date AS er_date, stay.service_date AS admission_date
FROM medical_claims AS visit JOIN medical_claims AS stay USING (member_id)
WHERE visit.service_type = 'ER' AND visit.claim_status = 'Approved' AND stay.service_type = 'Inpatient'
  AND stay.service_date - visit.service_date IN (0, 1)
