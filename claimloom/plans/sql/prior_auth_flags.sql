SELECT DISTINCT rx_id, member_id, drug_name, fill_date, therapy_class,
       CASE
           WHEN therapy_class IN ('glp1', 'glp1_weight', 'biologic', 'pcsk9', 'oral_oncology', 'growth_hormone')
               THEN 'listed_class'
           WHEN tier IN (3, 4) AND therapy_class IN (SELECT therapy_class FROM formulary WHERE tier IN (1, 2))
               THEN 'brand_with_generic'
           WHEN therapy_class = 'opioid' AND days_supply > 7 THEN 'opioid_supply'
       END AS reason
FROM pharmacy_claims JOIN formulary USING (drug_name)
WHERE reason IS NOT NULL
