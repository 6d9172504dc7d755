SELECT member_id, therapy_type, year(service_date)::INT AS service_year,
       count(*)::INT AS visit_count,
       min(service_date) FILTER (needs_authorization) AS authorization_date,
       min(service_date) FILTER (over_limit) AS over_limit_date
FROM {{therapy_visit_limits}}
GROUP BY ALL
HAVING count(*) >= 13
