WITH trimmed AS (
    SELECT *, trim(line, ' ' || chr(9)) AS content, regexp_full_match(content, '---+') AS is_underline
    FROM {{document_lines}}
), marked AS (
    SELECT *, lead(is_underline, 1, false) OVER (PARTITION BY doc_id ORDER BY line_no) AS is_heading
    FROM trimmed
    QUALIFY content <> '' AND NOT is_underline
), body AS (
    SELECT doc_id, line_no, line,
           count(*) FILTER (is_heading) OVER so_far AS section,
           last_value(if(is_heading, content, NULL) IGNORE NULLS) OVER so_far AS title
    FROM marked
    WINDOW so_far AS (PARTITION BY doc_id ORDER BY line_no)
    QUALIFY NOT is_heading
), pieces AS (
    SELECT *, (row_number() OVER (PARTITION BY doc_id, section ORDER BY line_no) - 1) // 20 AS piece FROM body
)
SELECT doc_id, (row_number() OVER (PARTITION BY doc_id ORDER BY section, piece))::INT AS chunk_id,
       title, string_agg(line, chr(10) ORDER BY line_no) AS text
FROM pieces
GROUP BY doc_id, section, piece, title
