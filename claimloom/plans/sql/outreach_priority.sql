WITH gaps AS (
    SELECT member_id, open_gaps, string_agg(measure, ',' ORDER BY measure) AS measures FROM {{care_gaps}} GROUP BY ALL
)
SELECT pcp, (row_number() OVER (PARTITION BY pcp ORDER BY open_gaps DESC, member_id))::INT AS priority,
       member_id, open_gaps, measures
FROM gaps JOIN (SELECT DISTINCT member_id, pcp FROM members) USING (member_id)
QUALIFY priority <= 25
