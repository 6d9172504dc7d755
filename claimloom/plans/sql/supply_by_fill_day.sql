WITH RECURSIVE days AS (
    SELECT member_id, therapy_class, fill_date, fill_date - DATE '1970-01-01' AS day,
           count(*) AS fills, sum(days_supply)::BIGINT AS supply,
           row_number() OVER (PARTITION BY member_id, therapy_class ORDER BY fill_date) AS step
    FROM (SELECT DISTINCT rx_id, member_id, drug_name, fill_date, days_supply FROM pharmacy_claims)
    JOIN formulary USING (drug_name)
    WHERE member_id IS NOT NULL AND fill_date IS NOT NULL AND days_supply > 0
    GROUP BY member_id, therapy_class, fill_date
), walked AS (
    SELECT *, day + supply AS runs_out, NULL::BIGINT AS gap FROM days WHERE step = 1
    UNION ALL
    SELECT days.*, greatest(days.day, walked.runs_out) + days.supply, days.day - walked.runs_out
    FROM walked JOIN days
      ON days.member_id = walked.member_id AND days.therapy_class = walked.therapy_class AND days.step = walked.step + 1
)
FROM walked
