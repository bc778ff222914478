-- Origin site extract: live units.
SELECT group_id AS origin_group_id, id AS origin_site_id, name, short_code, time_zone, external_ref_id
FROM org_unit
WHERE is_disabled = false AND is_demo = false AND is_archived = false AND id IS NOT NULL AND group_id IS NOT NULL
