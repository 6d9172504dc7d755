SELECT term, sum(tf)::BIGINT AS total_tf, df, count(DISTINCT doc_id) AS doc_count
FROM {{build_policy_index}}
GROUP BY term, df
