WITH events AS (
    SELECT 'medical' AS source, claim_id AS record_id, member_id, service_date AS event_date, paid_amt FROM medical_claims
    UNION ALL
    SELECT 'pharmacy', rx_id, member_id, fill_date, paid_amt FROM pharmacy_claims
)
SELECT source, record_id, member_id, event_date, count(*) AS row_count, sum(paid_amt)::DECIMAL(20, 2) AS paid_amt
FROM events
WHERE event_date IS NOT NULL
  AND member_id IN (SELECT member_id FROM members)
  AND NOT EXISTS (
      FROM members
      WHERE members.member_id = events.member_id
        AND event_date BETWEEN enrollment_start AND coalesce(enrollment_end, event_date)
  )
GROUP BY ALL
