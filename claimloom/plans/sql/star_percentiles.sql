WITH plans AS MATERIALIZED (FROM {{measure_scorecard}} WHERE plan_id IS NOT NULL),
standing AS (
    SELECT own.measure, own.plan_id, own.rate, count(*) - 1 AS others,
           count(*) FILTER (
               sign(own.numerator * peer.denominator - peer.numerator * own.denominator)
               = if(own.measure = 'hba1c_poor_control', -1, 1)
           ) AS worse
    FROM plans AS own JOIN plans AS peer ON peer.measure = own.measure
    GROUP BY ALL
)
SELECT measure, plan_id, rate, worse / greatest(others, 1) AS percentile,
       CASE WHEN percentile >= 0.90 THEN 5 WHEN percentile >= 0.75 THEN 4 END AS stars
FROM standing
