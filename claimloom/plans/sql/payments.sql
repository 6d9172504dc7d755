-- The rows that count as cost of care.
SELECT member_id, service_date AS event_date, service_type AS setting, false AS is_pharmacy, paid_amt
FROM medical_claims
WHERE claim_status = 'Approved'
UNION ALL
SELECT member_id, fill_date, 'Pharmacy', true, paid_amt FROM pharmacy_claims
