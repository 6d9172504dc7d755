SELECT member_id, name AS member_name, plan_name, pcp, rx_id, drug_name, ndc_code, drug_class, fill_date, days_supply
FROM members LEFT JOIN pharmacy_claims USING (member_id)
WHERE enrollment_end IS NULL
