WITH counts AS (
    SELECT measure, plan_id, target, count(*) AS denominator, count(*) FILTER (in_numerator) AS numerator
    FROM {{measure_outcomes}} JOIN (SELECT DISTINCT member_id, plan_id FROM members) USING (member_id)
    GROUP BY ALL
)
SELECT measure, plan_id, denominator, numerator, numerator / denominator AS rate, target::DECIMAL(4, 3) AS target,
       if(measure = 'hba1c_poor_control', numerator < target * denominator, numerator >= target * denominator) AS meets_target
FROM counts
