-- Reason names per group that differ only in case or outer spaces.
SELECT o.group_id, lower(regexp_replace(e.name, '^[{ws}]+|[{ws}]+$', '', 'g')) AS reason_key, list_sort(list(DISTINCT e.name)) AS variants
FROM unit_entry e JOIN org_unit o ON o.id = e.org_unit_id
WHERE e.kind = 'time_off_reason'
GROUP BY 1, 2 HAVING count(DISTINCT e.name) >= 2
