SELECT member_id, measure, (count(*) OVER (PARTITION BY member_id))::INT AS open_gaps
FROM {{measure_outcomes}}
WHERE has_gap
