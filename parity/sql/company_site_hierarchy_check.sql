-- Does each migrated site hang under the company of its origin unit?
WITH idl AS (SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq DESC) AS rn
  FROM (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup) WHERE source_id IS NOT NULL) WHERE rn = 1),
o AS (SELECT id AS origin_site_id, group_id FROM org_unit
      WHERE is_disabled = false AND is_demo = false AND is_archived = false AND id IS NOT NULL AND group_id IS NOT NULL),
links AS (SELECT related_group_id AS site, list_sort(list(DISTINCT group_id)) AS companies FROM org_group_map
          WHERE relationship_type_id = 1 AND deactivation_date IS NULL GROUP BY 1)
SELECT o.origin_site_id, s.destination_id AS dest_site_id, c.destination_id AS expected_company,
       coalesce(l.companies, []) AS actual_companies,
       coalesce(list_contains(coalesce(l.companies, []), c.destination_id), false) AS ok
FROM o JOIN idl s ON s.source_id = CAST(o.origin_site_id AS VARCHAR)
LEFT JOIN idl c ON c.source_id = CAST(o.group_id AS VARCHAR)
LEFT JOIN links l ON l.site = s.destination_id
WHERE s.destination_id IS NOT NULL
