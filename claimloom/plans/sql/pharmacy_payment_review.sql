WITH fills AS (
    SELECT rx_id, member_id, drug_name, fill_date, therapy_class,
           greatest(max(days_supply), 0) AS supply, greatest(max(paid_amt), 0)::DECIMAL(10, 2) AS at_stake
    FROM pharmacy_claims JOIN formulary USING (drug_name)
    WHERE member_id IS NOT NULL AND fill_date IS NOT NULL
    GROUP BY rx_id, member_id, drug_name, fill_date, therapy_class
), reviewed AS (
    SELECT rx_id, member_id, drug_name, fill_date, therapy_class,
           coalesce(mail.violation, false) AS mail_order,
           coalesce(steps.violation, false) AS step_one,
           therapy_class IN ('insulin', 'glp1') AND NOT EXISTS (
               FROM fills AS earlier
               WHERE earlier.member_id = fill.member_id AND earlier.fill_date < fill.fill_date
                 AND earlier.therapy_class IN ('sulfonylurea', 'dpp4')
           ) AS step_two,
           therapy_class IN ('glp1', 'glp1_weight') AND (
               SELECT max(other.fill_date) - min(other.fill_date) < 90 AND sum(other.supply) > 90
               FROM fills AS other
               WHERE other.member_id = fill.member_id AND other.fill_date <= fill.fill_date
                 AND other.therapy_class IN ('glp1', 'glp1_weight')
           ) AS initial_supply,
           at_stake
    FROM fills AS fill
    LEFT JOIN {{mail_order_audit}} AS mail USING (rx_id, member_id, drug_name, fill_date)
    LEFT JOIN {{step_therapy_audit}} AS steps USING (rx_id, member_id, drug_name, fill_date)
)
FROM reviewed WHERE mail_order OR step_one OR step_two OR initial_supply
