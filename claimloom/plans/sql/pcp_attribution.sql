WITH seen AS (
    SELECT member_id, provider_id, count(DISTINCT service_date) AS visit_count, max(service_date) AS last_visit_date
    FROM medical_claims
    WHERE claim_status = 'Approved' AND service_type IN ('Office Visit', 'Preventive')
      AND year(service_date) IN (2024, 2025)
      AND provider_id IN (SELECT provider_id FROM providers WHERE specialty IN ('Family Medicine', 'Internal Medicine'))
    GROUP BY ALL
), usual AS (
    SELECT *, sum(visit_count) OVER (PARTITION BY member_id) AS total_visits FROM seen
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY visit_count DESC, last_visit_date DESC, provider_id) = 1
)
SELECT member_id, provider_id, coalesce(visit_count, 0) AS visit_count, last_visit_date,
       coalesce(total_visits, 0)::BIGINT AS total_visits
FROM (SELECT DISTINCT member_id FROM members) LEFT JOIN usual USING (member_id)
