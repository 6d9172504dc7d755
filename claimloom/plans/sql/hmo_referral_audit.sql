WITH primary_care AS (SELECT provider_id FROM providers WHERE specialty IN ('Family Medicine', 'Internal Medicine')),
specialists AS (
    SELECT provider_id FROM providers WHERE specialty IS NOT NULL
    EXCEPT FROM primary_care
    EXCEPT SELECT provider_id FROM providers WHERE specialty IN ('Gynecology', 'Obstetrics/Gynecology')
), approved AS (FROM medical_claims WHERE claim_status = 'Approved'),
office AS (
    SELECT member_id, service_date,
           provider_id IN (SELECT provider_id FROM providers WHERE specialty = 'Psychiatry') AS mental_health
    FROM approved JOIN specialists USING (provider_id) WHERE service_type = 'Office Visit'
    QUALIFY NOT mental_health OR service_date > min(service_date) OVER (PARTITION BY member_id, mental_health)
), visits AS (
    SELECT DISTINCT member_id, service_date
    FROM office JOIN members USING (member_id)
    WHERE plan_type = 'HMO'
      AND service_date BETWEEN enrollment_start AND coalesce(enrollment_end, service_date)
)
SELECT visits.member_id, visits.service_date, max(earlier.service_date) AS last_primary_care_date,
       coalesce(visits.service_date - last_primary_care_date > 90, true) AS likely_unreferred
FROM visits
LEFT JOIN (FROM approved SEMI JOIN primary_care USING (provider_id)) AS earlier
  ON earlier.member_id = visits.member_id AND earlier.service_date <= visits.service_date
GROUP BY visits.member_id, visits.service_date
