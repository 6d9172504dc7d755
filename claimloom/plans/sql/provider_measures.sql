SELECT location, specialty, network_status,
       count(DISTINCT provider_id) AS provider_count,
       avg(avg_cost_per_visit) AS avg_cost_benchmark
FROM providers
GROUP BY ALL
