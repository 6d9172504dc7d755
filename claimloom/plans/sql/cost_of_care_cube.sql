WITH conditions AS (SELECT member_id, min(chronic_condition) AS chronic_condition FROM members GROUP BY member_id),
dated AS (SELECT *, year(event_date)::INT AS service_year FROM {{payments}} WHERE event_date IS NOT NULL)
SELECT grouping(service_year, setting, chronic_condition)::INT AS rolled_up,
       service_year, setting, chronic_condition,
       count(*) AS row_count,
       count(DISTINCT member_id) AS member_count,
       sum(paid_amt)::DECIMAL(20, 2) AS total_paid
FROM dated JOIN conditions USING (member_id)
GROUP BY CUBE (service_year, setting, chronic_condition)
HAVING count(*) > 0
