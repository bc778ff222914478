-- Whole flsa_codes job: reconciled detail rows with the origin audit trail.
WITH lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
idl AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) AS rn FROM lk WHERE source_id IS NOT NULL) WHERE rn = 1),
o AS (SELECT group_id AS origin_group_id, org_unit_id AS origin_site_id, vendor_code AS flsa_code,
       CASE WHEN regexp_matches(trim(internal_code), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(internal_code) AS INTEGER) - 1 END AS flsa_value
FROM integration_mapping
WHERE mapping_type_id = 19 AND org_unit_id IS NOT NULL AND group_id IS NOT NULL),
d AS (SELECT setting_id AS id, group_id AS dest_site_id, code AS flsa_code, value AS flsa_value
FROM group_setting WHERE kind = 'flsa_code' AND group_id IS NOT NULL),
e AS (SELECT idl.destination_id AS dest_site_id, o.flsa_code AS flsa_code, CAST(o.flsa_value AS VARCHAR) AS flsa_value, CAST(o.origin_site_id AS VARCHAR) AS _origin_origin_site_id, o.flsa_code AS _origin_flsa_code, CAST(o.flsa_value AS VARCHAR) AS _origin_flsa_value FROM o LEFT JOIN idl ON idl.source_id = regexp_replace(CAST(o.origin_site_id AS VARCHAR), '^[{ws}]+|[{ws}]+$', '', 'g')),
a AS (SELECT d.dest_site_id AS dest_site_id, d.flsa_code AS flsa_code, CAST(d.flsa_value AS VARCHAR) AS flsa_value FROM d),
eh AS (SELECT *, sha256(to_json([flsa_value])::VARCHAR) AS _h FROM e),
ah AS (SELECT *, sha256(to_json([flsa_value])::VARCHAR) AS _h FROM a),
rec AS (SELECT coalesce(eh.dest_site_id, ah.dest_site_id) AS dest_site_id, coalesce(eh.flsa_code, ah.flsa_code) AS flsa_code, eh._origin_origin_site_id, eh._origin_flsa_code, eh._origin_flsa_value, eh.flsa_value AS flsa_value_expected, eh._h AS _hash_expected, ah.flsa_value AS flsa_value_actual, ah._h AS _hash_actual, CASE WHEN ah._h IS NULL THEN 'MISSING_IN_DEST' WHEN eh._h IS NULL THEN 'EXTRA_IN_DEST' WHEN eh._h = ah._h THEN 'MATCH' ELSE 'MISMATCH' END AS reconciliation_status FROM eh FULL OUTER JOIN ah ON eh.dest_site_id IS NOT DISTINCT FROM ah.dest_site_id AND eh.flsa_code IS NOT DISTINCT FROM ah.flsa_code)
SELECT dest_site_id, flsa_code, _origin_origin_site_id, _origin_flsa_code, _origin_flsa_value, flsa_value_expected, flsa_value_actual, reconciliation_status FROM rec
