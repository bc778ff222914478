-- Destination sites for units without a lookup entry, by normalised name.
WITH lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup)
SELECT DISTINCT o.id AS origin_site_id, g.group_id AS dest_site_id, replace(upper(regexp_replace(o.name, '^[{ws}]+|[{ws}]+$', '', 'g')), 'ẞ', 'SS') AS name_key
FROM org_unit o JOIN org_group g ON g.group_type = 'Site' AND replace(upper(CASE WHEN strpos(regexp_replace(g.name, '^[{ws}]+|[{ws}]+$', '', 'g'), chr(10)) > 0 THEN regexp_replace(g.name, '^[{ws}]+|[{ws}]+$', '', 'g') ELSE regexp_replace(regexp_replace(g.name, '^[{ws}]+|[{ws}]+$', '', 'g'), '{prefix}', '\1') END), 'ẞ', 'SS') = replace(upper(regexp_replace(o.name, '^[{ws}]+|[{ws}]+$', '', 'g')), 'ẞ', 'SS')
WHERE CAST(o.id AS VARCHAR) NOT IN (SELECT source_id FROM lk WHERE source_id IS NOT NULL)
