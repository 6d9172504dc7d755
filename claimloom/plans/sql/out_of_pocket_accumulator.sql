WITH shares AS (
    SELECT member_id, service_date AS share_date, if(benefit = 'emergency' AND waived, 0, visits.copay) AS share
    FROM {{visit_cost_share}} AS visits LEFT JOIN {{er_admission_waiver}} AS waivers USING (member_id, service_date)
    WHERE in_network
    UNION ALL
    SELECT member_id, fill_date, max(member_share)
    FROM {{rx_cost_share}}
    WHERE member_id IS NOT NULL AND fill_date IS NOT NULL
    GROUP BY rx_id, member_id, fill_date
), days AS (
    SELECT member_id, share_date, sum(share)::DECIMAL(20, 2) AS day_share FROM shares GROUP BY ALL HAVING sum(share) > 0
), capped AS (
    SELECT *, least(sum(day_share) OVER (PARTITION BY member_id, year(share_date) ORDER BY share_date), 4000)
              ::DECIMAL(20, 2) AS accumulated
    FROM days
)
SELECT *,
       (accumulated - lag(accumulated, 1, 0) OVER (PARTITION BY member_id, year(share_date) ORDER BY share_date))
       ::DECIMAL(20, 2) AS member_pays,
       (day_share - member_pays)::DECIMAL(20, 2) AS plan_absorbs
FROM capped
