-- Whole time_off_reasons job: reconciled detail rows with the origin audit trail.
WITH lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
idf AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq) AS rn FROM lk WHERE source_id IS NOT NULL) WHERE rn = 1),
o AS (SELECT DISTINCT trim(e.name) AS reason_value, o.group_id AS origin_group_id, true AS is_active
FROM unit_entry e JOIN org_unit o ON o.id = e.org_unit_id
WHERE e.kind = 'time_off_reason' AND lower(e.name) NOT LIKE '%do not use%' AND o.group_id IS NOT NULL),
d AS (SELECT group_id AS dest_org_id, code AS reason_value, enabled AS is_active
FROM group_setting WHERE kind = 'time_off_reason' AND group_id IS NOT NULL),
e AS (SELECT idf.destination_id AS dest_org_id, o.reason_value AS reason_value, CAST(CASE WHEN upper(regexp_replace(CASE WHEN o.is_active THEN 'True' WHEN NOT o.is_active THEN 'False' END, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('TRUE', '1') THEN 1 ELSE 0 END AS VARCHAR) AS is_active, CAST(o.origin_group_id AS VARCHAR) AS _origin_origin_group_id, o.reason_value AS _origin_reason_value, CASE WHEN o.is_active THEN 'True' WHEN NOT o.is_active THEN 'False' END AS _origin_is_active FROM o LEFT JOIN idf ON idf.source_id = regexp_replace(CAST(o.origin_group_id AS VARCHAR), '^[{ws}]+|[{ws}]+$', '', 'g')),
a AS (SELECT d.dest_org_id AS dest_org_id, d.reason_value AS reason_value, CAST(CASE WHEN upper(regexp_replace(CASE WHEN d.is_active THEN 'True' WHEN NOT d.is_active THEN 'False' END, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('TRUE', '1') THEN 1 ELSE 0 END AS VARCHAR) AS is_active FROM d),
eh AS (SELECT *, sha256(to_json([is_active])::VARCHAR) AS _h FROM e),
ah AS (SELECT *, sha256(to_json([is_active])::VARCHAR) AS _h FROM a),
rec AS (SELECT coalesce(eh.dest_org_id, ah.dest_org_id) AS dest_org_id, coalesce(eh.reason_value, ah.reason_value) AS reason_value, eh._origin_origin_group_id, eh._origin_reason_value, eh._origin_is_active, eh.is_active AS is_active_expected, eh._h AS _hash_expected, ah.is_active AS is_active_actual, ah._h AS _hash_actual, CASE WHEN ah._h IS NULL THEN 'MISSING_IN_DEST' WHEN eh._h IS NULL THEN 'EXTRA_IN_DEST' WHEN eh._h = ah._h THEN 'MATCH' ELSE 'MISMATCH' END AS reconciliation_status FROM eh FULL OUTER JOIN ah ON eh.dest_org_id IS NOT DISTINCT FROM ah.dest_org_id AND eh.reason_value IS NOT DISTINCT FROM ah.reason_value)
SELECT dest_org_id, reason_value, _origin_origin_group_id, _origin_reason_value, _origin_is_active, is_active_expected, is_active_actual, reconciliation_status FROM rec
