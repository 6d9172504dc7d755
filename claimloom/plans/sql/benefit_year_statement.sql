WITH shares AS (
    SELECT member_id, share_date, true AS in_network, day_share AS share, 4000 AS maximum
    FROM {{out_of_pocket_accumulator}}
    UNION ALL
    SELECT member_id, service_date, false, if(benefit = 'emergency' AND waived, 0, visits.copay), 5000
    FROM {{visit_cost_share}} AS visits LEFT JOIN {{er_admission_waiver}} AS waivers USING (member_id, service_date)
    WHERE NOT in_network
), running AS (
    SELECT *, sum(share) OVER (PARTITION BY member_id, in_network, year(share_date) ORDER BY share_date) AS so_far
    FROM shares
)
SELECT member_id, year(share_date)::INT AS benefit_year, in_network,
       sum(share)::DECIMAL(20, 2) AS cost_share,
       least(cost_share, maximum)::DECIMAL(20, 2) AS member_pays,
       (cost_share - member_pays)::DECIMAL(20, 2) AS plan_absorbs,
       (maximum - member_pays)::DECIMAL(20, 2) AS remaining,
       min(share_date) FILTER (so_far >= maximum) AS reached_date
FROM running
GROUP BY member_id, benefit_year, in_network, maximum
HAVING sum(share) > 0
