-- Employee ids with no lookup entry: row count and five samples.
WITH lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
e AS (SELECT u.org_unit_id, u.email_address AS email,
       u.first_name || ' ' || u.last_name AS full_name,
       u.id AS employee_id, CAST(1 AS BIGINT) AS record_count, 'employee' AS entity_type
FROM app_user u
WHERE u.org_unit_id IN (SELECT id FROM org_unit WHERE id IS NOT NULL)
  AND u.role_id IS NOT NULL AND u.pay_code_id IS NOT NULL
  AND u.employment_type IS NOT NULL AND u.employment_type NOT IN ('agency', 'contractor')
  AND u.home_org_unit_id IS NULL
  AND u.created_date <= TIMESTAMP '2026-01-01 00:00:00'
  AND (u.employment_status IN ('active', 'inactive')
       OR (u.employment_status = 'terminated' AND u.end_date > TIMESTAMP '2025-01-01 00:00:00'))
),
miss AS (SELECT regexp_replace(CAST(employee_id AS VARCHAR), '^[{ws}]+|[{ws}]+$', '', 'g') AS v FROM e
         WHERE regexp_replace(CAST(employee_id AS VARCHAR), '^[{ws}]+|[{ws}]+$', '', 'g') NOT IN (SELECT source_id FROM lk WHERE source_id IS NOT NULL))
SELECT (SELECT count(*) FROM miss) AS unmapped_rows,
       coalesce((SELECT list(v ORDER BY v) FROM (SELECT DISTINCT v FROM miss ORDER BY v LIMIT 5)), []) AS samples
