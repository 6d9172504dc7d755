WITH september_claims AS (FROM medical_claims WHERE service_date <= DATE '2025-09-30'),
september_fills AS (FROM pharmacy_claims WHERE fill_date <= DATE '2025-09-30'),
september_results AS (FROM lab_results WHERE result_date <= DATE '2025-09-30'),
earlier AS (
    WITH medical_claims AS (FROM september_claims),
         pharmacy_claims AS (FROM september_fills),
         lab_results AS (FROM september_results)
    SELECT member_id, measure FROM {{care_gaps}}
), locations AS (
    SELECT member_id, location
    FROM medical_claims JOIN providers USING (provider_id)
    WHERE service_date <= DATE '2025-12-31' AND location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY service_date DESC, location) = 1
), people AS (
    SELECT member_id, 2025 - year(min(dob)) AS age, min(chronic_condition) AS condition FROM members GROUP BY member_id
), cohorts AS (
    SELECT member_id,
           unnest(['all', 'age_band', 'condition', 'location']) AS cohort_type,
           unnest([
               'all',
               CASE WHEN age < 45 THEN 'under 45' WHEN age <= 64 THEN '45-64' WHEN age > 64 THEN '65+' END,
               condition,
               location
           ]) AS cohort
    FROM people LEFT JOIN locations USING (member_id)
)
SELECT measure, cohort_type, cohort, count(*) AS earlier_gaps, count(*) FILTER (NOT has_gap) AS closed_gaps,
       closed_gaps / earlier_gaps AS closure_rate
FROM earlier JOIN cohorts USING (member_id) LEFT JOIN {{measure_outcomes}} USING (member_id, measure)
GROUP BY measure, cohort_type, cohort
