WITH asked AS (
    SELECT DISTINCT question_id, category AS scope, lower(unnest(regexp_extract_all(text, '[\p{L}\p{Nd}]+'))) AS term
    FROM policy_questions
), scores AS (
    SELECT question_id, doc_id, chunk_id, sum(term_score) AS score
    FROM asked JOIN {{term_scores}} USING (term) JOIN policy_docs USING (doc_id)
    WHERE scope IS NULL OR scope = category
    GROUP BY ALL
)
SELECT question_id,
       (row_number() OVER (PARTITION BY question_id ORDER BY round(score, 6) DESC, doc_id, chunk_id))::INT AS rank,
       doc_id, chunk_id, title, score
FROM scores JOIN {{policy_chunks}} USING (doc_id, chunk_id)
QUALIFY rank <= 5
