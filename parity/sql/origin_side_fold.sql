-- Origin side of strip_prefix on TARGET: trimmed and upper-cased only.
SELECT id AS origin_site_id, replace(upper(regexp_replace(name, '^[{ws}]+|[{ws}]+$', '', 'g')), 'ẞ', 'SS') AS site_name
FROM org_unit
WHERE is_disabled = false AND is_demo = false AND is_archived = false AND id IS NOT NULL AND group_id IS NOT NULL
