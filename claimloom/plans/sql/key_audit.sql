WITH cells (table_name, column_name, kind, missing, bad_value) AS (
    SELECT 'members', 'member_id', 'primary', member_id IS NULL,
           if(count(*) OVER (PARTITION BY member_id) > 1, member_id, NULL) FROM members
    UNION ALL SELECT 'medical_claims', 'claim_id', 'primary', claim_id IS NULL,
           if(count(*) OVER (PARTITION BY claim_id) > 1, claim_id, NULL) FROM medical_claims
    UNION ALL SELECT 'pharmacy_claims', 'rx_id', 'primary', rx_id IS NULL,
           if(count(*) OVER (PARTITION BY rx_id) > 1, rx_id, NULL) FROM pharmacy_claims
    UNION ALL SELECT 'providers', 'provider_id', 'primary', provider_id IS NULL,
           if(count(*) OVER (PARTITION BY provider_id) > 1, provider_id, NULL) FROM providers
    UNION ALL SELECT 'medical_claims', 'member_id', 'foreign', member_id IS NULL,
           if(member_id IN (SELECT member_id FROM members), NULL, member_id) FROM medical_claims
    UNION ALL SELECT 'pharmacy_claims', 'member_id', 'foreign', member_id IS NULL,
           if(member_id IN (SELECT member_id FROM members), NULL, member_id) FROM pharmacy_claims
    UNION ALL SELECT 'medical_claims', 'provider_id', 'foreign', provider_id IS NULL,
           if(provider_id IN (SELECT provider_id FROM providers), NULL, provider_id) FROM medical_claims
), checks (table_name, column_name, kind) AS (
    VALUES ('members', 'member_id', 'primary'), ('medical_claims', 'claim_id', 'primary'),
           ('pharmacy_claims', 'rx_id', 'primary'), ('providers', 'provider_id', 'primary'),
           ('medical_claims', 'member_id', 'foreign'), ('pharmacy_claims', 'member_id', 'foreign'),
           ('medical_claims', 'provider_id', 'foreign')
)
SELECT table_name, column_name, kind, count(missing) AS row_count, count(*) FILTER (missing) AS null_rows,
       count(DISTINCT bad_value) AS bad_values, count(bad_value) AS bad_rows
FROM checks LEFT JOIN cells USING (table_name, column_name, kind)
GROUP BY ALL
