WITH months AS (
    SELECT range::DATE AS month FROM range(DATE '2023-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)
), enrolled AS (
    SELECT DISTINCT member_id, plan_id, month
    FROM members JOIN months ON enrollment_start <= month AND coalesce(enrollment_end, month) >= month
)
SELECT plan_id, month,
       count(DISTINCT enrolled.member_id) AS member_count,
       coalesce(sum(paid_amt) FILTER (NOT is_pharmacy), 0)::DECIMAL(20, 2) AS medical_paid,
       coalesce(sum(paid_amt) FILTER (is_pharmacy), 0)::DECIMAL(20, 2) AS pharmacy_paid,
       coalesce(sum(paid_amt), 0)::DOUBLE / member_count AS cost_per_member
FROM enrolled
LEFT JOIN {{payments}} AS paid ON paid.member_id = enrolled.member_id AND date_trunc('month', event_date) = month
GROUP BY plan_id, month
