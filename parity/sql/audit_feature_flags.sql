-- Whole feature_flags job: reconciled detail rows with the origin audit trail.
WITH lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
idl AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) AS rn FROM lk WHERE source_id IS NOT NULL) WHERE rn = 1),
o AS (SELECT DISTINCT org_unit_id AS origin_site_id, true AS feature_flag FROM unit_entry WHERE kind = 'feature_flag' AND org_unit_id IS NOT NULL AND name = 'shift_swap'),
d AS (WITH lk2 AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
guid AS (SELECT destination_id AS g FROM lk2 WHERE entity = 'feature' AND source_id = 'shift_swap' ORDER BY seq LIMIT 1)
SELECT group_id AS dest_site_id, enabled AS feature_flag
FROM group_setting WHERE kind = 'feature_flag' AND code = (SELECT g FROM guid) AND group_id IS NOT NULL),
e AS (SELECT idl.destination_id AS dest_site_id, CAST(CASE WHEN upper(regexp_replace(CASE WHEN o.feature_flag THEN 'True' WHEN NOT o.feature_flag THEN 'False' END, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('TRUE', '1') THEN 1 ELSE 0 END AS VARCHAR) AS feature_flag, CAST(o.origin_site_id AS VARCHAR) AS _origin_origin_site_id, CASE WHEN o.feature_flag THEN 'True' WHEN NOT o.feature_flag THEN 'False' END AS _origin_feature_flag FROM o LEFT JOIN idl ON idl.source_id = regexp_replace(CAST(o.origin_site_id AS VARCHAR), '^[{ws}]+|[{ws}]+$', '', 'g')),
a AS (SELECT d.dest_site_id AS dest_site_id, CAST(CASE WHEN upper(regexp_replace(CASE WHEN d.feature_flag THEN 'True' WHEN NOT d.feature_flag THEN 'False' END, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('TRUE', '1') THEN 1 ELSE 0 END AS VARCHAR) AS feature_flag FROM d),
eh AS (SELECT *, sha256(to_json([feature_flag])::VARCHAR) AS _h FROM e),
ah AS (SELECT *, sha256(to_json([feature_flag])::VARCHAR) AS _h FROM a),
rec AS (SELECT coalesce(eh.dest_site_id, ah.dest_site_id) AS dest_site_id, eh._origin_origin_site_id, eh._origin_feature_flag, eh.feature_flag AS feature_flag_expected, eh._h AS _hash_expected, ah.feature_flag AS feature_flag_actual, ah._h AS _hash_actual, CASE WHEN ah._h IS NULL THEN 'MISSING_IN_DEST' WHEN eh._h IS NULL THEN 'EXTRA_IN_DEST' WHEN eh._h = ah._h THEN 'MATCH' ELSE 'MISMATCH' END AS reconciliation_status FROM eh FULL OUTER JOIN ah ON eh.dest_site_id IS NOT DISTINCT FROM ah.dest_site_id)
SELECT dest_site_id, _origin_origin_site_id, _origin_feature_flag, feature_flag_expected, feature_flag_actual, reconciliation_status FROM rec
