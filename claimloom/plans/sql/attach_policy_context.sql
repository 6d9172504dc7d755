WITH spend AS (
    SELECT drug_class, sum(paid_amt)::DECIMAL(20, 2) AS total_pharmacy_spend FROM pharmacy_claims GROUP BY drug_class
), asked AS (
    SELECT DISTINCT drug_class, lower(unnest(regexp_extract_all(drug_class, '[\p{L}\p{Nd}]+'))) AS term FROM spend
), scores AS (
    SELECT drug_class, doc_id, chunk_id, sum(term_score) AS score FROM asked JOIN {{term_scores}} USING (term) GROUP BY ALL
), best AS (
    SELECT *, row_number() OVER (PARTITION BY drug_class ORDER BY round(score, 6) DESC, doc_id, chunk_id) AS place
    FROM scores JOIN {{policy_chunks}} USING (doc_id, chunk_id)
    QUALIFY place <= 3
)
SELECT drug_class, total_pharmacy_spend, coalesce(place, 0)::INT AS rank, doc_id, chunk_id, title, text AS passage, score
FROM spend LEFT JOIN best USING (drug_class)
