-- What each term of a passage adds to the passage's BM25 score.
WITH entries AS MATERIALIZED (FROM {{build_policy_index}}),
lengths AS (SELECT DISTINCT doc_id, chunk_id, chunk_length FROM entries)
SELECT term, doc_id, chunk_id,
       ln(1 + ((SELECT count(*) FROM lengths) - df + 0.5::DOUBLE) / (df + 0.5::DOUBLE))
       * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * chunk_length / (SELECT avg(chunk_length) FROM lengths))) AS term_score
FROM entries
