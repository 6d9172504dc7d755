WITH fills AS (
    SELECT DISTINCT rx_id, member_id, drug_name, fill_date, therapy_class
    FROM pharmacy_claims JOIN formulary USING (drug_name)
    WHERE member_id IS NOT NULL AND fill_date IS NOT NULL
), steps (pathway, therapy_class, required_class) AS (
    VALUES ('diabetes', 'insulin', 'metformin'), ('diabetes', 'glp1', 'metformin'),
           ('lipid', 'statin_brand', 'statin_generic'), ('lipid', 'pcsk9', 'statin_generic')
)
SELECT fill.rx_id, fill.member_id, fill.drug_name, fill.fill_date, pathway,
       min(earlier.fill_date) AS prerequisite_date, count(earlier.fill_date) = 0 AS violation
FROM fills AS fill
JOIN steps USING (therapy_class)
LEFT JOIN fills AS earlier
  ON earlier.member_id = fill.member_id AND earlier.therapy_class = required_class AND earlier.fill_date < fill.fill_date
GROUP BY ALL
