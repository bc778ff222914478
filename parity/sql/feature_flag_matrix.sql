-- Every feature's on/off state per site in both systems.
WITH lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
feats AS (SELECT source_id AS feature_key, destination_id AS guid FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq) AS rn
  FROM lk WHERE entity = 'feature' AND source_id IS NOT NULL) WHERE rn = 1),
idl AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) AS rn FROM lk WHERE source_id IS NOT NULL) WHERE rn = 1),
units AS (SELECT o.id AS origin_site_id, idl.destination_id AS dest_site_id
          FROM org_unit o JOIN idl ON idl.source_id = CAST(o.id AS VARCHAR) WHERE idl.destination_id IS NOT NULL),
o_on AS (SELECT DISTINCT org_unit_id, name FROM unit_entry WHERE kind = 'feature_flag'),
d_on AS (SELECT group_id, code, bool_or(coalesce(enabled, false)) AS is_on FROM group_setting
         WHERE kind = 'feature_flag' GROUP BY ALL)
SELECT u.origin_site_id, u.dest_site_id, f.feature_key, o.org_unit_id IS NOT NULL AS origin_on,
       coalesce(d.is_on, false) AS destination_on,
       (o.org_unit_id IS NOT NULL) = coalesce(d.is_on, false) AS agree
FROM units u JOIN feats f ON true
LEFT JOIN o_on o ON o.org_unit_id = u.origin_site_id AND o.name = f.feature_key
LEFT JOIN d_on d ON d.group_id = u.dest_site_id AND d.code = f.guid
