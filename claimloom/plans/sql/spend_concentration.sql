WITH costs AS (
    SELECT member_id, coalesce(sum(paid_amt) FILTER (year(event_date) = 2025), 0)::DECIMAL(20, 2) AS total_cost
    FROM (SELECT DISTINCT member_id FROM members) LEFT JOIN {{payments}} USING (member_id)
    GROUP BY member_id
)
SELECT member_id, total_cost,
       row_number() OVER ranking AS cost_rank,
       (sum(total_cost) OVER ranking)::DECIMAL(20, 2) AS cumulative_cost,
       cumulative_cost::DOUBLE / nullif(sum(total_cost) OVER (), 0)::DOUBLE AS cumulative_share,
       ceil(100 * cost_rank / count(*) OVER ())::INT AS top_percent
FROM costs
WINDOW ranking AS (ORDER BY total_cost DESC, member_id)
