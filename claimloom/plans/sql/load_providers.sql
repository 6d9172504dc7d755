SELECT file_id, line_no, fields[1] AS provider_id, fields[2] AS name, fields[3] AS specialty, fields[4] AS npi,
       fields[5] AS network_status, fields[6] AS location, fields[7]::DECIMAL(10, 2) AS avg_cost_per_visit
FROM {{delivered_lines}}
WHERE target_table = 'providers' AND reason IS NULL
