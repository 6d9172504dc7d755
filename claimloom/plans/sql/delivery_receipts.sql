SELECT file_id, files.target_table,
       count(line_no) - count(reason) AS accepted_lines,
       count(reason) AS rejected_lines,
       min(line_no) FILTER (reason IS NOT NULL) AS first_rejected_line,
       arg_min(reason, line_no) FILTER (reason IS NOT NULL) AS first_reason,
       CASE
           WHEN files.target_table NOT IN ('members', 'medical_claims', 'pharmacy_claims', 'providers')
               THEN 'unknown_table'
           WHEN count(line_no) = 0 THEN 'empty'
           WHEN rejected_lines = 0 THEN 'loaded'
           WHEN accepted_lines = 0 THEN 'rejected'
           ELSE 'partly_loaded'
       END AS status
FROM staged_files AS files LEFT JOIN {{delivered_lines}} USING (file_id)
GROUP BY file_id, files.target_table
