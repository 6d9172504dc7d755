WITH fills AS (
    SELECT *, if(maintenance AND days_supply = 90, 2, (days_supply::BIGINT + 29) // 30) AS periods
    FROM pharmacy_claims LEFT JOIN formulary USING (drug_name)
)
SELECT rx_id, member_id, drug_name, fill_date, days_supply, tier,
       CASE
           WHEN days_supply > 0 AND tier BETWEEN 1 AND 4 THEN periods * [10, 25, 50, 90][tier]
           WHEN days_supply > 0 AND tier = 5 AND paid_amt IS NOT NULL
               THEN least(greatest(round(paid_amt * 0.25, 2), 0), periods * 250)
       END::DECIMAL(14, 2) AS member_share
FROM fills
