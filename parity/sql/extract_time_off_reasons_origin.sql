-- Origin time-off reason extract.
SELECT DISTINCT trim(e.name) AS reason_value, o.group_id AS origin_group_id, true AS is_active
FROM unit_entry e JOIN org_unit o ON o.id = e.org_unit_id
WHERE e.kind = 'time_off_reason' AND lower(e.name) NOT LIKE '%do not use%' AND o.group_id IS NOT NULL
