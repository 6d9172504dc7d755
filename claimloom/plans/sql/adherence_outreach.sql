SELECT member_id, measure, covered_days, pdc, 292 - covered_days AS days_short
FROM (FROM {{adherence_diabetes}} UNION ALL BY NAME FROM {{adherence_hypertension}})
WHERE covered_days BETWEEN 219 AND 291
