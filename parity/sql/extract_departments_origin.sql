-- Origin department extract: distinct names per origin group.
SELECT DISTINCT o.group_id AS origin_group_id,
       CASE WHEN e.name IN ('Default', 'All Locations') THEN 'Campus-Wide' ELSE e.name END AS dept_name,
       CAST(1 AS BIGINT) AS record_count, 'unit' AS dept_type, 'origin_group_id,dept_name' AS unique_key
FROM unit_entry e JOIN org_unit o ON o.id = e.org_unit_id
WHERE e.kind = 'department' AND o.group_id IS NOT NULL
