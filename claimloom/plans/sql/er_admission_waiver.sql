SELECT visit.member_id, visit.service_date,
       min(stay.service_date) AS admission_date,
       admission_date IS NOT NULL AS waived,
       if(waived, 0, 250)::DECIMAL(10, 2) AS copay
FROM medical_claims AS visit
LEFT JOIN medical_claims AS stay
  ON stay.member_id = visit.member_id AND stay.service_type = 'Inpatient'
 AND stay.service_date BETWEEN visit.service_date AND visit.service_date + 1
WHERE visit.service_type = 'ER' AND visit.claim_status = 'Approved'
  AND visit.member_id IS NOT NULL AND visit.service_date IS NOT NULL
GROUP BY visit.member_id, visit.service_date
