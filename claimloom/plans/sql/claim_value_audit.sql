WITH findings AS (
    SELECT claim_id, unnest([
        CASE WHEN allowed_amt > billed_amt THEN 'allowed_above_billed' END,
        CASE WHEN paid_amt > allowed_amt THEN 'paid_above_allowed' END,
        CASE WHEN billed_amt < 0 OR allowed_amt < 0 OR paid_amt < 0 THEN 'negative_amount' END,
        CASE WHEN claim_status = 'Denied' AND paid_amt <> 0 THEN 'denied_but_paid' END,
        CASE WHEN coalesce(claim_status, '') NOT IN ('Approved', 'Denied', 'Pending') THEN 'unknown_status' END,
        CASE WHEN coalesce(service_type, '') NOT IN ('Office Visit', 'Outpatient', 'Inpatient', 'ER', 'Preventive')
             THEN 'unknown_service_type' END
    ]) AS rule
    FROM medical_claims
)
SELECT claim_id, rule, count(*) AS row_count FROM findings WHERE rule IS NOT NULL GROUP BY ALL
