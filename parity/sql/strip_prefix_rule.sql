-- strip_prefix of every destination group name.
SELECT group_id, name, replace(upper(CASE WHEN strpos(regexp_replace(name, '^[{ws}]+|[{ws}]+$', '', 'g'), chr(10)) > 0 THEN regexp_replace(name, '^[{ws}]+|[{ws}]+$', '', 'g') ELSE regexp_replace(regexp_replace(name, '^[{ws}]+|[{ws}]+$', '', 'g'), '{prefix}', '\1') END), 'ẞ', 'SS') AS stripped FROM org_group
