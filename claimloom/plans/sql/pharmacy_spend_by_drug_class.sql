WITH classes AS (
    SELECT drug_class, sum(paid_amt) AS paid, count(paid_amt) AS priced, count(DISTINCT rx_id) AS fills
    FROM pharmacy_claims
    GROUP BY drug_class
)
SELECT drug_class,
       paid::DECIMAL(20, 2) AS total_pharmacy_spend,
       fills AS fill_count,
       (sign(paid) * (((abs(paid) * 200)::BIGINT + priced) // (2 * priced)) * 0.01)::DECIMAL(10, 2) AS avg_cost_per_fill
FROM classes
ORDER BY paid DESC NULLS LAST, drug_class NULLS LAST
