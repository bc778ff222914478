-- Cardinality hint of each valid dataset's first key rule against its key repeats.
{dataset_sides},
nm AS (SELECT rule_id, regexp_replace(dataset_name, '^[{ws}]+|[{ws}]+$', '', 'g') AS dataset_name, regexp_replace(source_column, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_column,
       lower(regexp_replace(target_column, '^[{ws}]+|[{ws}]+$', '', 'g')) AS target_column,
       CASE WHEN coalesce(regexp_replace(rule_type, '^[{ws}]+|[{ws}]+$', '', 'g'), '') = '' THEN 'direct' ELSE lower(regexp_replace(rule_type, '^[{ws}]+|[{ws}]+$', '', 'g')) END AS rule_type,
       coalesce(upper(regexp_replace(is_key, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('Y', 'YES', 'TRUE', '1'), false) AS is_key,
       CASE WHEN upper(regexp_replace(apply_on, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('SOURCE', 'TARGET', 'BOTH') THEN upper(regexp_replace(apply_on, '^[{ws}]+|[{ws}]+$', '', 'g')) ELSE 'BOTH' END AS apply_on,
       CASE WHEN coalesce(regexp_replace(parameters, '^[{ws}]+|[{ws}]+$', '', 'g'), '') = '' THEN '{}' ELSE regexp_replace(parameters, '^[{ws}]+|[{ws}]+$', '', 'g') END AS parameters,
       regexp_replace(cardinality, '^[{ws}]+|[{ws}]+$', '', 'g') AS cardinality
FROM column_map
WHERE coalesce(regexp_replace(source_column, '^[{ws}]+|[{ws}]+$', '', 'g'), '') <> '' AND coalesce(regexp_replace(target_column, '^[{ws}]+|[{ws}]+$', '', 'g'), '') <> ''),
{mapping_errors}
first_key AS (SELECT dataset_name, cardinality FROM (
  SELECT dataset_name, cardinality, row_number() OVER (PARTITION BY dataset_name ORDER BY rule_id) AS rn
  FROM nm WHERE is_key) WHERE rn = 1),
counts AS (SELECT 'employees' AS dataset, (SELECT count(*) FROM (SELECT person_id FROM employees_e GROUP BY ALL HAVING count(*) > 1)) AS o, (SELECT count(*) FROM (SELECT person_id FROM employees_a GROUP BY ALL HAVING count(*) > 1)) AS d UNION ALL
SELECT 'sites' AS dataset, (SELECT count(*) FROM (SELECT dest_site_id FROM sites_e GROUP BY ALL HAVING count(*) > 1)) AS o, (SELECT count(*) FROM (SELECT dest_site_id FROM sites_a GROUP BY ALL HAVING count(*) > 1)) AS d UNION ALL
SELECT 'departments' AS dataset, (SELECT count(*) FROM (SELECT dest_org_id, dept_name FROM departments_e GROUP BY ALL HAVING count(*) > 1)) AS o, (SELECT count(*) FROM (SELECT dest_org_id, dept_name FROM departments_a GROUP BY ALL HAVING count(*) > 1)) AS d UNION ALL
SELECT 'feature_flags' AS dataset, (SELECT count(*) FROM (SELECT dest_site_id FROM feature_flags_e GROUP BY ALL HAVING count(*) > 1)) AS o, (SELECT count(*) FROM (SELECT dest_site_id FROM feature_flags_a GROUP BY ALL HAVING count(*) > 1)) AS d UNION ALL
SELECT 'flsa_codes' AS dataset, (SELECT count(*) FROM (SELECT dest_site_id, flsa_code FROM flsa_codes_e GROUP BY ALL HAVING count(*) > 1)) AS o, (SELECT count(*) FROM (SELECT dest_site_id, flsa_code FROM flsa_codes_a GROUP BY ALL HAVING count(*) > 1)) AS d UNION ALL
SELECT 'time_off_reasons' AS dataset, (SELECT count(*) FROM (SELECT dest_org_id, reason_value FROM time_off_reasons_e GROUP BY ALL HAVING count(*) > 1)) AS o, (SELECT count(*) FROM (SELECT dest_org_id, reason_value FROM time_off_reasons_a GROUP BY ALL HAVING count(*) > 1)) AS d)
SELECT c.dataset, f.cardinality AS hint, c.o AS origin_repeats, c.d AS destination_repeats,
       CASE WHEN f.cardinality = '1:1' THEN c.o = 0 AND c.d = 0 WHEN f.cardinality = 'N:1' THEN c.d = 0
            WHEN f.cardinality = '1:N' THEN c.o = 0 ELSE true END AS ok
FROM counts c JOIN first_key f ON f.dataset_name = c.dataset JOIN valid v ON v.dataset_name = c.dataset
WHERE v.valid AND f.cardinality IS NOT NULL
