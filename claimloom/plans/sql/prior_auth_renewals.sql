WITH fills AS (
    SELECT *, min(fill_date) OVER (PARTITION BY member_id, drug_name) AS first_fill
    FROM {{prior_auth_flags}}
    WHERE member_id IS NOT NULL
), periods AS (
    SELECT member_id, drug_name, fill_date, n::INT AS renewal_no,
           (first_fill + to_years(n::INT))::DATE AS valid_from,
           (first_fill + to_years(n::INT + 1))::DATE - 1 AS valid_until
    FROM fills, unnest(range(year(fill_date) - year(first_fill) + 1)) AS numbers (n)
)
SELECT member_id, drug_name, renewal_no, valid_from, valid_until, count(*) AS fill_count
FROM periods
WHERE fill_date BETWEEN valid_from AND valid_until
GROUP BY ALL
