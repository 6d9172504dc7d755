SELECT file_id, line_no, fields[1] AS claim_id, fields[2] AS member_id, fields[3]::DATE AS service_date,
       fields[4] AS provider_id, fields[5] AS icd10_code, fields[6] AS procedure_code,
       fields[7]::DECIMAL(10, 2) AS billed_amt, fields[8]::DECIMAL(10, 2) AS allowed_amt,
       fields[9]::DECIMAL(10, 2) AS paid_amt, fields[10] AS claim_status, fields[11] AS service_type
FROM {{delivered_lines}}
WHERE target_table = 'medical_claims' AND reason IS NULL
