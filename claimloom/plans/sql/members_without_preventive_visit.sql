SELECT count(*) AS members_without_preventive_visit
FROM (
    SELECT member_id FROM members WHERE enrollment_end IS NULL
    EXCEPT
    SELECT member_id FROM medical_claims WHERE service_type = 'Preventive' AND service_date >= DATE '2025-04-15'
)
