FROM (
    SELECT nullif(nullif(nullif(COLUMNS(* EXCLUDE (avg_cost_per_visit)), 'NULL'), 'null'), ''), avg_cost_per_visit
    FROM providers
)
WHERE provider_id IS NOT NULL
