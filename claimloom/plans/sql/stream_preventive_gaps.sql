SELECT member_id,
       max(service_date) FILTER (service_type = 'Preventive') AS last_preventive_date,
       coalesce(last_preventive_date < DATE '2025-04-15', true) AS has_gap
FROM members LEFT JOIN medical_claims USING (member_id)
WHERE enrollment_end IS NULL
GROUP BY member_id
