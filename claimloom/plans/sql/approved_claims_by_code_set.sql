-- Each distinct approved claim row of a member and day, once for every code set that it is in.
SELECT DISTINCT * EXCLUDE (lookback_months)
FROM {{claims_by_code_set}}
WHERE claim_status = 'Approved' AND member_id IS NOT NULL AND service_date IS NOT NULL
