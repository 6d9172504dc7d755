-- The fills that give supply by the end of 2025. ACE inhibitors and ARBs appear again as one pool.
SELECT DISTINCT rx_id, member_id, drug_name, fill_date, days_supply,
       unnest(if(therapy_class IN ('ace_inhibitor', 'arb'), [therapy_class, 'ace_inhibitor or arb'], [therapy_class])) AS pool
FROM pharmacy_claims JOIN formulary USING (drug_name)
WHERE member_id IS NOT NULL AND days_supply > 0 AND fill_date <= DATE '2025-12-31'
