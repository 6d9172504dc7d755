WITH latest AS (
    SELECT * FROM members
    QUALIFY row_number() OVER (
        PARTITION BY member_id
        ORDER BY enrollment_start DESC NULLS LAST, name DESC NULLS LAST, dob DESC NULLS LAST,
                 gender DESC NULLS LAST, plan_id DESC NULLS LAST, plan_name DESC NULLS LAST,
                 plan_type DESC NULLS LAST, pcp DESC NULLS LAST, chronic_condition DESC NULLS LAST,
                 smoker_ind DESC NULLS LAST, enrollment_end DESC NULLS LAST
    ) = 1
), medical AS (
    SELECT member_id, count(DISTINCT claim_id) AS ids, sum(paid_amt) AS paid, max(service_date) AS last_date
    FROM medical_claims GROUP BY member_id
), pharmacy AS (
    SELECT member_id, count(DISTINCT rx_id) AS ids, sum(paid_amt) AS paid, max(fill_date) AS last_date
    FROM pharmacy_claims GROUP BY member_id
)
SELECT latest.*,
       coalesce(medical.ids, 0) AS claim_count,
       medical.paid::DECIMAL(20, 2) AS total_paid_amount,
       medical.last_date AS last_service_date,
       coalesce(pharmacy.ids, 0) AS rx_count,
       pharmacy.paid::DECIMAL(20, 2) AS total_pharmacy_spend,
       pharmacy.last_date AS last_fill_date,
       (coalesce(medical.paid, 0) + coalesce(pharmacy.paid, 0))::DECIMAL(20, 2) AS total_cost
FROM latest LEFT JOIN medical USING (member_id) LEFT JOIN pharmacy USING (member_id)
