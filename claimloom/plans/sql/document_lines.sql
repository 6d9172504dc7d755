-- Every line of the policy documents, blank ones included.
SELECT doc_id, generate_subscripts(lines, 1)::INT AS line_no, regexp_replace(unnest(lines), '\r$', '') AS line
FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM policy_docs)
