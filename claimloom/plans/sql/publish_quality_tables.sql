SELECT 'member_outcomes' AS table_name, count(DISTINCT member_id) AS row_count FROM members
UNION ALL SELECT 'measure_scorecard', count(*) FROM {{measure_scorecard}}
UNION ALL SELECT 'star_percentiles', count(*) FROM {{star_percentiles}}
UNION ALL SELECT 'care_gaps', count(*) FROM {{care_gaps}}
UNION ALL SELECT 'outreach_priority', count(*) FROM {{outreach_priority}}
