-- Mapped and reconciled sides of all six datasets.
WITH employees_lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
employees_idl AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) AS rn FROM employees_lk WHERE source_id IS NOT NULL) WHERE rn = 1),
employees_idf AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq) AS rn FROM employees_lk WHERE source_id IS NOT NULL) WHERE rn = 1),
employees_o AS (SELECT u.org_unit_id, u.email_address AS email,
       u.first_name || ' ' || u.last_name AS full_name,
       u.id AS employee_id, CAST(1 AS BIGINT) AS record_count, 'employee' AS entity_type
FROM app_user u
WHERE u.org_unit_id IN (SELECT id FROM org_unit WHERE id IS NOT NULL)
  AND u.role_id IS NOT NULL AND u.pay_code_id IS NOT NULL
  AND u.employment_type IS NOT NULL AND u.employment_type NOT IN ('agency', 'contractor')
  AND u.home_org_unit_id IS NULL
  AND u.created_date <= TIMESTAMP '2026-01-01 00:00:00'
  AND (u.employment_status IN ('active', 'inactive')
       OR (u.employment_status = 'terminated' AND u.end_date > TIMESTAMP '2025-01-01 00:00:00'))),
employees_d AS (SELECT dest_site_id, email, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
       person_id, CAST(1 AS BIGINT) AS record_count
FROM (SELECT DISTINCT m.home_site_id AS dest_site_id, p.email, m.external_id, p.first_name, p.last_name, p.person_id
      FROM person p JOIN person_site_map m ON p.person_id = m.person_id
      WHERE m.home_site_id IN (SELECT group_id FROM org_group WHERE group_type = 'Site'))),
employees_e AS (SELECT idl.destination_id AS person_id, idf.destination_id AS dest_site_id, o.email AS email, o.full_name AS full_name, CAST(o.record_count AS VARCHAR) AS record_count, CAST(o.employee_id AS VARCHAR) AS _origin_employee_id, CAST(o.org_unit_id AS VARCHAR) AS _origin_org_unit_id, o.email AS _origin_email, o.full_name AS _origin_full_name, CAST(o.record_count AS VARCHAR) AS _origin_record_count FROM employees_o AS o LEFT JOIN employees_idl AS idl ON idl.source_id = regexp_replace(CAST(o.employee_id AS VARCHAR), '^[{ws}]+|[{ws}]+$', '', 'g') LEFT JOIN employees_idf AS idf ON idf.source_id = regexp_replace(CAST(o.org_unit_id AS VARCHAR), '^[{ws}]+|[{ws}]+$', '', 'g')),
employees_a AS (SELECT d.person_id AS person_id, d.dest_site_id AS dest_site_id, d.email AS email, d.full_name AS full_name, CAST(d.record_count AS VARCHAR) AS record_count FROM employees_d AS d),
employees_eh AS (SELECT *, sha256(to_json([dest_site_id, email, full_name, record_count])::VARCHAR) AS _h FROM employees_e),
employees_ah AS (SELECT *, sha256(to_json([dest_site_id, email, full_name, record_count])::VARCHAR) AS _h FROM employees_a),
employees_rec AS (SELECT coalesce(eh.person_id, ah.person_id) AS person_id, CASE WHEN ah._h IS NULL THEN 'MISSING_IN_DEST' WHEN eh._h IS NULL THEN 'EXTRA_IN_DEST' WHEN eh._h = ah._h THEN 'MATCH' ELSE 'MISMATCH' END AS reconciliation_status FROM employees_eh AS eh FULL OUTER JOIN employees_ah AS ah ON eh.person_id IS NOT DISTINCT FROM ah.person_id),
sites_lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
sites_idl AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) AS rn FROM sites_lk WHERE source_id IS NOT NULL) WHERE rn = 1),
sites_o AS (SELECT group_id AS origin_group_id, id AS origin_site_id, name, short_code, time_zone, external_ref_id
FROM org_unit
WHERE is_disabled = false AND is_demo = false AND is_archived = false AND id IS NOT NULL AND group_id IS NOT NULL),
sites_d AS (SELECT s.group_id AS dest_site_id, s.name AS site_name, b.name, b.abbreviation, b.time_zone AS timezone,
       b.street, b.city, b.state, b.zip, b.phone_number AS phonenumber
FROM org_group_map l
JOIN org_group c ON c.group_id = l.group_id AND c.group_type = 'Company'
JOIN org_group s ON s.group_id = l.related_group_id AND s.group_type = 'Site'
JOIN building b ON b.site_id = s.group_id AND b.location_type = 'Building'
WHERE l.relationship_type_id IN (1, 2, 3)),
sites_e AS (SELECT idl.destination_id AS dest_site_id, replace(upper(regexp_replace(o.name, '^[{ws}]+|[{ws}]+$', '', 'g')), 'ẞ', 'SS') AS site_name, o.short_code AS abbreviation, o.time_zone AS timezone, CAST(o.origin_site_id AS VARCHAR) AS _origin_origin_site_id, o.name AS _origin_name, o.short_code AS _origin_short_code, o.time_zone AS _origin_time_zone FROM sites_o AS o LEFT JOIN sites_idl AS idl ON idl.source_id = regexp_replace(CAST(o.origin_site_id AS VARCHAR), '^[{ws}]+|[{ws}]+$', '', 'g')),
sites_a AS (SELECT d.dest_site_id AS dest_site_id, replace(upper(CASE WHEN strpos(regexp_replace(d.site_name, '^[{ws}]+|[{ws}]+$', '', 'g'), chr(10)) > 0 THEN regexp_replace(d.site_name, '^[{ws}]+|[{ws}]+$', '', 'g') ELSE regexp_replace(regexp_replace(d.site_name, '^[{ws}]+|[{ws}]+$', '', 'g'), '{prefix}', '\1') END), 'ẞ', 'SS') AS site_name, d.abbreviation AS abbreviation, d.timezone AS timezone FROM sites_d AS d),
sites_eh AS (SELECT *, sha256(to_json([site_name, abbreviation, timezone])::VARCHAR) AS _h FROM sites_e),
sites_ah AS (SELECT *, sha256(to_json([site_name, abbreviation, timezone])::VARCHAR) AS _h FROM sites_a),
sites_rec AS (SELECT coalesce(eh.dest_site_id, ah.dest_site_id) AS dest_site_id, CASE WHEN ah._h IS NULL THEN 'MISSING_IN_DEST' WHEN eh._h IS NULL THEN 'EXTRA_IN_DEST' WHEN eh._h = ah._h THEN 'MATCH' ELSE 'MISMATCH' END AS reconciliation_status FROM sites_eh AS eh FULL OUTER JOIN sites_ah AS ah ON eh.dest_site_id IS NOT DISTINCT FROM ah.dest_site_id),
departments_lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
departments_idm AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY destination_id IS NULL, n DESC, destination_id) AS rn
  FROM (SELECT source_id, destination_id, count(*) AS n FROM departments_lk WHERE source_id IS NOT NULL GROUP BY ALL)) WHERE rn = 1),
departments_o AS (SELECT DISTINCT o.group_id AS origin_group_id,
       CASE WHEN e.name IN ('Default', 'All Locations') THEN 'Campus-Wide' ELSE e.name END AS dept_name,
       CAST(1 AS BIGINT) AS record_count, 'unit' AS dept_type, 'origin_group_id,dept_name' AS unique_key
FROM unit_entry e JOIN org_unit o ON o.id = e.org_unit_id
WHERE e.kind = 'department' AND o.group_id IS NOT NULL),
departments_d AS (SELECT DISTINCT m.group_id AS dest_org_id, g.name AS dept_name, 'unit' AS dept_type, CAST(1 AS BIGINT) AS record_count
FROM org_group g JOIN org_group_map m ON m.related_group_id = g.group_id
WHERE g.group_type = 'Department' AND m.relationship_type_id IN (1, 2, 3)
  AND m.deactivation_date IS NULL AND m.group_id IS NOT NULL),
departments_e AS (SELECT idm.destination_id AS dest_org_id, replace(upper(regexp_replace(o.dept_name, '^[{ws}]+|[{ws}]+$', '', 'g')), 'ẞ', 'SS') AS dept_name, CAST(o.record_count AS VARCHAR) AS record_count, CAST(o.origin_group_id AS VARCHAR) AS _origin_origin_group_id, o.dept_name AS _origin_dept_name, CAST(o.record_count AS VARCHAR) AS _origin_record_count FROM departments_o AS o LEFT JOIN departments_idm AS idm ON idm.source_id = regexp_replace(CAST(o.origin_group_id AS VARCHAR), '^[{ws}]+|[{ws}]+$', '', 'g')),
departments_a AS (SELECT d.dest_org_id AS dest_org_id, replace(upper(CASE WHEN strpos(regexp_replace(d.dept_name, '^[{ws}]+|[{ws}]+$', '', 'g'), chr(10)) > 0 THEN regexp_replace(d.dept_name, '^[{ws}]+|[{ws}]+$', '', 'g') ELSE regexp_replace(regexp_replace(d.dept_name, '^[{ws}]+|[{ws}]+$', '', 'g'), '{prefix}', '\1') END), 'ẞ', 'SS') AS dept_name, CAST(d.record_count AS VARCHAR) AS record_count FROM departments_d AS d),
departments_eh AS (SELECT *, sha256(to_json([record_count])::VARCHAR) AS _h FROM departments_e),
departments_ah AS (SELECT *, sha256(to_json([record_count])::VARCHAR) AS _h FROM departments_a),
departments_rec AS (SELECT coalesce(eh.dest_org_id, ah.dest_org_id) AS dest_org_id, coalesce(eh.dept_name, ah.dept_name) AS dept_name, CASE WHEN ah._h IS NULL THEN 'MISSING_IN_DEST' WHEN eh._h IS NULL THEN 'EXTRA_IN_DEST' WHEN eh._h = ah._h THEN 'MATCH' ELSE 'MISMATCH' END AS reconciliation_status FROM departments_eh AS eh FULL OUTER JOIN departments_ah AS ah ON eh.dest_org_id IS NOT DISTINCT FROM ah.dest_org_id AND eh.dept_name IS NOT DISTINCT FROM ah.dept_name),
feature_flags_lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
feature_flags_idl AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) AS rn FROM feature_flags_lk WHERE source_id IS NOT NULL) WHERE rn = 1),
feature_flags_o AS (SELECT DISTINCT org_unit_id AS origin_site_id, true AS feature_flag FROM unit_entry WHERE kind = 'feature_flag' AND org_unit_id IS NOT NULL AND name = 'shift_swap'),
feature_flags_d AS (WITH lk2 AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
guid AS (SELECT destination_id AS g FROM lk2 WHERE entity = 'feature' AND source_id = 'shift_swap' ORDER BY seq LIMIT 1)
SELECT group_id AS dest_site_id, enabled AS feature_flag
FROM group_setting WHERE kind = 'feature_flag' AND code = (SELECT g FROM guid) AND group_id IS NOT NULL),
feature_flags_e AS (SELECT idl.destination_id AS dest_site_id, CAST(CASE WHEN upper(regexp_replace(CASE WHEN o.feature_flag THEN 'True' WHEN NOT o.feature_flag THEN 'False' END, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('TRUE', '1') THEN 1 ELSE 0 END AS VARCHAR) AS feature_flag, CAST(o.origin_site_id AS VARCHAR) AS _origin_origin_site_id, CASE WHEN o.feature_flag THEN 'True' WHEN NOT o.feature_flag THEN 'False' END AS _origin_feature_flag FROM feature_flags_o AS o LEFT JOIN feature_flags_idl AS idl ON idl.source_id = regexp_replace(CAST(o.origin_site_id AS VARCHAR), '^[{ws}]+|[{ws}]+$', '', 'g')),
feature_flags_a AS (SELECT d.dest_site_id AS dest_site_id, CAST(CASE WHEN upper(regexp_replace(CASE WHEN d.feature_flag THEN 'True' WHEN NOT d.feature_flag THEN 'False' END, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('TRUE', '1') THEN 1 ELSE 0 END AS VARCHAR) AS feature_flag FROM feature_flags_d AS d),
feature_flags_eh AS (SELECT *, sha256(to_json([feature_flag])::VARCHAR) AS _h FROM feature_flags_e),
feature_flags_ah AS (SELECT *, sha256(to_json([feature_flag])::VARCHAR) AS _h FROM feature_flags_a),
feature_flags_rec AS (SELECT coalesce(eh.dest_site_id, ah.dest_site_id) AS dest_site_id, CASE WHEN ah._h IS NULL THEN 'MISSING_IN_DEST' WHEN eh._h IS NULL THEN 'EXTRA_IN_DEST' WHEN eh._h = ah._h THEN 'MATCH' ELSE 'MISMATCH' END AS reconciliation_status FROM feature_flags_eh AS eh FULL OUTER JOIN feature_flags_ah AS ah ON eh.dest_site_id IS NOT DISTINCT FROM ah.dest_site_id),
flsa_codes_lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
flsa_codes_idl AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) AS rn FROM flsa_codes_lk WHERE source_id IS NOT NULL) WHERE rn = 1),
flsa_codes_o AS (SELECT group_id AS origin_group_id, org_unit_id AS origin_site_id, vendor_code AS flsa_code,
       CASE WHEN regexp_matches(trim(internal_code), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(internal_code) AS INTEGER) - 1 END AS flsa_value
FROM integration_mapping
WHERE mapping_type_id = 19 AND org_unit_id IS NOT NULL AND group_id IS NOT NULL),
flsa_codes_d AS (SELECT setting_id AS id, group_id AS dest_site_id, code AS flsa_code, value AS flsa_value
FROM group_setting WHERE kind = 'flsa_code' AND group_id IS NOT NULL),
flsa_codes_e AS (SELECT idl.destination_id AS dest_site_id, o.flsa_code AS flsa_code, CAST(o.flsa_value AS VARCHAR) AS flsa_value, CAST(o.origin_site_id AS VARCHAR) AS _origin_origin_site_id, o.flsa_code AS _origin_flsa_code, CAST(o.flsa_value AS VARCHAR) AS _origin_flsa_value FROM flsa_codes_o AS o LEFT JOIN flsa_codes_idl AS idl ON idl.source_id = regexp_replace(CAST(o.origin_site_id AS VARCHAR), '^[{ws}]+|[{ws}]+$', '', 'g')),
flsa_codes_a AS (SELECT d.dest_site_id AS dest_site_id, d.flsa_code AS flsa_code, CAST(d.flsa_value AS VARCHAR) AS flsa_value FROM flsa_codes_d AS d),
flsa_codes_eh AS (SELECT *, sha256(to_json([flsa_value])::VARCHAR) AS _h FROM flsa_codes_e),
flsa_codes_ah AS (SELECT *, sha256(to_json([flsa_value])::VARCHAR) AS _h FROM flsa_codes_a),
flsa_codes_rec AS (SELECT coalesce(eh.dest_site_id, ah.dest_site_id) AS dest_site_id, coalesce(eh.flsa_code, ah.flsa_code) AS flsa_code, CASE WHEN ah._h IS NULL THEN 'MISSING_IN_DEST' WHEN eh._h IS NULL THEN 'EXTRA_IN_DEST' WHEN eh._h = ah._h THEN 'MATCH' ELSE 'MISMATCH' END AS reconciliation_status FROM flsa_codes_eh AS eh FULL OUTER JOIN flsa_codes_ah AS ah ON eh.dest_site_id IS NOT DISTINCT FROM ah.dest_site_id AND eh.flsa_code IS NOT DISTINCT FROM ah.flsa_code),
time_off_reasons_lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
time_off_reasons_idf AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq) AS rn FROM time_off_reasons_lk WHERE source_id IS NOT NULL) WHERE rn = 1),
time_off_reasons_o AS (SELECT DISTINCT trim(e.name) AS reason_value, o.group_id AS origin_group_id, true AS is_active
FROM unit_entry e JOIN org_unit o ON o.id = e.org_unit_id
WHERE e.kind = 'time_off_reason' AND lower(e.name) NOT LIKE '%do not use%' AND o.group_id IS NOT NULL),
time_off_reasons_d AS (SELECT group_id AS dest_org_id, code AS reason_value, enabled AS is_active
FROM group_setting WHERE kind = 'time_off_reason' AND group_id IS NOT NULL),
time_off_reasons_e AS (SELECT idf.destination_id AS dest_org_id, o.reason_value AS reason_value, CAST(CASE WHEN upper(regexp_replace(CASE WHEN o.is_active THEN 'True' WHEN NOT o.is_active THEN 'False' END, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('TRUE', '1') THEN 1 ELSE 0 END AS VARCHAR) AS is_active, CAST(o.origin_group_id AS VARCHAR) AS _origin_origin_group_id, o.reason_value AS _origin_reason_value, CASE WHEN o.is_active THEN 'True' WHEN NOT o.is_active THEN 'False' END AS _origin_is_active FROM time_off_reasons_o AS o LEFT JOIN time_off_reasons_idf AS idf ON idf.source_id = regexp_replace(CAST(o.origin_group_id AS VARCHAR), '^[{ws}]+|[{ws}]+$', '', 'g')),
time_off_reasons_a AS (SELECT d.dest_org_id AS dest_org_id, d.reason_value AS reason_value, CAST(CASE WHEN upper(regexp_replace(CASE WHEN d.is_active THEN 'True' WHEN NOT d.is_active THEN 'False' END, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('TRUE', '1') THEN 1 ELSE 0 END AS VARCHAR) AS is_active FROM time_off_reasons_d AS d),
time_off_reasons_eh AS (SELECT *, sha256(to_json([is_active])::VARCHAR) AS _h FROM time_off_reasons_e),
time_off_reasons_ah AS (SELECT *, sha256(to_json([is_active])::VARCHAR) AS _h FROM time_off_reasons_a),
time_off_reasons_rec AS (SELECT coalesce(eh.dest_org_id, ah.dest_org_id) AS dest_org_id, coalesce(eh.reason_value, ah.reason_value) AS reason_value, CASE WHEN ah._h IS NULL THEN 'MISSING_IN_DEST' WHEN eh._h IS NULL THEN 'EXTRA_IN_DEST' WHEN eh._h = ah._h THEN 'MATCH' ELSE 'MISMATCH' END AS reconciliation_status FROM time_off_reasons_eh AS eh FULL OUTER JOIN time_off_reasons_ah AS ah ON eh.dest_org_id IS NOT DISTINCT FROM ah.dest_org_id AND eh.reason_value IS NOT DISTINCT FROM ah.reason_value)
