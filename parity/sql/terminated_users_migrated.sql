-- Users terminated before the cutoff that still exist in the destination.
WITH idl AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) AS rn
  FROM (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup) WHERE source_id IS NOT NULL) WHERE rn = 1)
SELECT u.id, idl.destination_id AS person_id, u.end_date
FROM app_user u JOIN idl ON idl.source_id = CAST(u.id AS VARCHAR)
WHERE u.employment_status = 'terminated' AND (u.end_date IS NULL OR u.end_date <= TIMESTAMP '2025-01-01 00:00:00')
  AND idl.destination_id IN (SELECT person_id FROM person)
