-- Destination department extract: active department links per company.
SELECT DISTINCT m.group_id AS dest_org_id, g.name AS dept_name, 'unit' AS dept_type, CAST(1 AS BIGINT) AS record_count
FROM org_group g JOIN org_group_map m ON m.related_group_id = g.group_id
WHERE g.group_type = 'Department' AND m.relationship_type_id IN (1, 2, 3)
  AND m.deactivation_date IS NULL AND m.group_id IS NOT NULL
