-- Users per origin unit at the 0.5, 0.9, 0.99 quantiles (rank ceil(q*n)) and the maximum.
WITH c AS (SELECT org_unit_id, count(*) AS n FROM app_user GROUP BY 1),
s AS (SELECT n, row_number() OVER (ORDER BY n) AS rk FROM c),
q(q) AS (VALUES (0.5), (0.9), (0.99))
SELECT CAST(q.q AS DOUBLE) AS q,
       (SELECT n FROM s WHERE rk = greatest(1, CAST(ceil(q.q * (SELECT count(*) FROM c)) AS BIGINT))) AS users
FROM q
UNION ALL SELECT 1.0, (SELECT max(n) FROM c)
