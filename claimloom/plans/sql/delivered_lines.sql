-- Every line of the deliveries that is not skipped, with its unquoted fields and the reason to reject it, if any.
-- A column's kind is its width if it holds text.
WITH layouts (target_table, kinds) AS (
    VALUES ('members', ['20', '100', 'date', '10', '20', '100', '20', '100', '50', 'flag', 'date', 'date']),
           ('medical_claims', ['20', '20', 'date', '20', '10', '10', 'amount', 'amount', 'amount', '20', '30']),
           ('pharmacy_claims', ['20', '20', '100', '15', '50', 'days', 'amount', 'date', '20']),
           ('providers', ['20', '100', '50', '15', '20', '100', 'amount'])
), files AS (
    SELECT file_id, target_table, kinds, string_split(csv_text, chr(10)) AS lines
    FROM staged_files JOIN layouts USING (target_table)
), lines AS (
    SELECT file_id, target_table, kinds, generate_subscripts(lines, 1)::INT AS line_no,
           regexp_replace(unnest(lines), '\r$', '') AS line
    FROM files
), split AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS raw_fields
    FROM lines
    WHERE line_no > 1 AND line <> ''
), unquoted AS (
    SELECT *, [
        if(field IN ('NULL', 'null', ''), NULL, field)
        FOR field IN [if(starts_with(raw, '"'), replace(raw[2:-2], '""', '"'), raw) FOR raw IN raw_fields]
    ] AS fields
    FROM split
), judged AS (
    SELECT *, list_transform(fields, lambda field, i: CASE
        WHEN field IS NULL THEN 'fine'
        WHEN kinds[i] = 'date' THEN if(
            regexp_full_match(field, '\d{4}-\d\d-\d\d') AND try_cast(field AS DATE) >= DATE '0001-01-01', 'fine', 'bad')
        WHEN kinds[i] = 'flag' THEN if(lower(field) IN ('true', 'false'), 'fine', 'bad')
        WHEN kinds[i] = 'days' THEN if(
            regexp_full_match(field, '[+-]?\d+') AND abs(try_cast(field AS HUGEINT)) < 100000, 'fine', 'bad')
        WHEN kinds[i] = 'amount' THEN if(
            regexp_full_match(field, '[+-]?\d+(\.\d+)?') AND abs(try_cast(field AS DECIMAL(38, 2))) < 100000000,
            'fine', 'bad')
        WHEN length(field) > try_cast(kinds[i] AS INT) THEN 'long'
        ELSE 'fine'
    END) AS verdicts
    FROM unquoted
)
SELECT file_id, target_table, line_no, line, fields,
       CASE
           WHEN len(fields) <> len(kinds) OR array_to_string(raw_fields, ',') <> line THEN 'field_count'
           WHEN fields[1] IS NULL THEN 'null_id'
           WHEN list_contains(verdicts, 'long') THEN 'too_long'
           WHEN list_contains(verdicts, 'bad') THEN 'bad_value'
       END AS reason
FROM judged
