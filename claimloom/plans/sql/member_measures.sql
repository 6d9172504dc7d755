SELECT plan_type, chronic_condition, gender, smoker_ind,
       count(DISTINCT member_id) AS member_count,
       count(DISTINCT member_id) FILTER (enrollment_end IS NULL) AS active_member_count
FROM members
GROUP BY ALL
