WITH words AS (
    SELECT doc_id, chunk_id, lower(unnest(regexp_extract_all(concat_ws(' ', title, text), '[\p{L}\p{Nd}]+'))) AS term
    FROM {{policy_chunks}}
)
SELECT term, doc_id, chunk_id, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
       (sum(count(*)) OVER (PARTITION BY doc_id, chunk_id))::BIGINT AS chunk_length
FROM words
GROUP BY term, doc_id, chunk_id
