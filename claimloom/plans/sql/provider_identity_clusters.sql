WITH RECURSIVE links AS (
    SELECT a.provider_id AS one, b.provider_id AS other
    FROM providers a JOIN providers b USING (npi) WHERE npi <> ''
    UNION
    SELECT a.provider_id, b.provider_id
    FROM providers a JOIN providers b USING (name, location) WHERE name <> '' AND location <> ''
), reach AS (
    SELECT provider_id, provider_id AS reached FROM providers
    UNION
    SELECT provider_id, other FROM reach JOIN links ON reached = one
)
SELECT provider_id, min(reached) AS cluster_id, count(DISTINCT reached) AS cluster_size
FROM reach
GROUP BY provider_id
