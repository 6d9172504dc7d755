SELECT file_id, target_table, line_no, line, reason FROM {{delivered_lines}} WHERE reason IS NOT NULL
