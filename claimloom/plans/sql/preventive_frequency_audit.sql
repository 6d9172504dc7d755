WITH rules (set_name, for_gender, min_age, max_age, every_years) AS (
    VALUES ('wellness_visit', NULL, NULL, NULL, 1), ('colonoscopy', NULL, 45, 75, 10),
           ('fecal_test', NULL, 45, 75, 1), ('stool_dna', NULL, 45, 75, 1), ('mammogram', 'F', 40, NULL, 1),
           ('cervical_cytology', 'F', 21, 65, 3), ('cervical_cotest', 'F', 30, 65, 5)
), days AS (
    SELECT member_id, set_name, service_date,
           coalesce(bool_or(provider_id IN (
               SELECT provider_id FROM providers WHERE network_status = 'In-Network'
           )), false) AS in_network,
           lag(service_date) OVER (PARTITION BY member_id, set_name ORDER BY service_date) AS previous_date
    FROM {{approved_claims_by_code_set}}
    GROUP BY member_id, set_name, service_date
)
SELECT member_id, set_name, service_date,
       EXISTS (
           FROM members
           WHERE members.member_id = days.member_id
             AND (for_gender IS NULL OR gender = for_gender)
             AND (min_age IS NULL OR year(service_date) - year(dob) >= min_age)
             AND (max_age IS NULL OR year(service_date) - year(dob) <= max_age)
       ) AS eligible,
       in_network, previous_date,
       coalesce(if(every_years = 1, year(previous_date) = year(service_date),
                   service_date < previous_date + to_years(every_years)), false) AS too_soon
FROM days JOIN rules USING (set_name)
