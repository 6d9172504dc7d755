SELECT upper(target_table) AS tbl, count(line) - count(reason) AS row_count, count(reason) AS rejected_count
FROM (SELECT unnest(['members', 'medical_claims', 'pharmacy_claims', 'providers']) AS target_table)
LEFT JOIN {{delivered_lines}} USING (target_table)
GROUP BY target_table
