FROM {{document_lines}} WHERE trim(line, ' ' || chr(9)) <> ''
