SELECT file_id, line_no, fields[1] AS rx_id, fields[2] AS member_id, fields[3] AS drug_name, fields[4] AS ndc_code,
       fields[5] AS drug_class, fields[6]::INT AS days_supply, fields[7]::DECIMAL(10, 2) AS paid_amt,
       fields[8]::DATE AS fill_date, fields[9] AS prescriber_id
FROM {{delivered_lines}}
WHERE target_table = 'pharmacy_claims' AND reason IS NULL
