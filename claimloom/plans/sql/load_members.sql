SELECT file_id, line_no, fields[1] AS member_id, fields[2] AS name, fields[3]::DATE AS dob, fields[4] AS gender,
       fields[5] AS plan_id, fields[6] AS plan_name, fields[7] AS plan_type, fields[8] AS pcp,
       fields[9] AS chronic_condition, fields[10]::BOOLEAN AS smoker_ind,
       fields[11]::DATE AS enrollment_start, fields[12]::DATE AS enrollment_end
FROM {{delivered_lines}}
WHERE target_table = 'members' AND reason IS NULL
