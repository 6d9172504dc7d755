SELECT member_id, 'adherence_hypertension' AS measure, covered_days >= 292 AS in_numerator,
       covered_days, covered_days / 365 AS pdc
FROM {{carried_supply}}
WHERE pool = 'ace_inhibitor or arb' AND fill_count >= 2
  AND member_id IN (SELECT member_id FROM members WHERE 2025 - year(dob) BETWEEN 18 AND 85)
  AND member_id IN (SELECT member_id FROM medical_claims WHERE icd10_code = 'I10' AND service_date <= DATE '2025-12-31')
