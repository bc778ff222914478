-- Ancestor-descendant pairs over active links with the shortest depth.
WITH RECURSIVE e AS (SELECT DISTINCT group_id AS a, related_group_id AS d FROM org_group_map
                     WHERE deactivation_date IS NULL AND relationship_type_id IN (1, 2, 3)),
walk(a, d, depth) AS (SELECT a, d, 1 FROM e
                      UNION SELECT w.a, e.d, w.depth + 1 FROM walk w JOIN e ON e.a = w.d
                      WHERE w.depth < (SELECT count(*) FROM e))
SELECT a AS ancestor, d AS descendant, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY 1, 2
