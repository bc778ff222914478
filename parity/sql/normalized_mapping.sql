-- Mapping rows normalised for the reconcile jobs.
SELECT rule_id, regexp_replace(dataset_name, '^[{ws}]+|[{ws}]+$', '', 'g') AS dataset_name, regexp_replace(source_column, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_column,
       lower(regexp_replace(target_column, '^[{ws}]+|[{ws}]+$', '', 'g')) AS target_column,
       CASE WHEN coalesce(regexp_replace(rule_type, '^[{ws}]+|[{ws}]+$', '', 'g'), '') = '' THEN 'direct' ELSE lower(regexp_replace(rule_type, '^[{ws}]+|[{ws}]+$', '', 'g')) END AS rule_type,
       coalesce(upper(regexp_replace(is_key, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('Y', 'YES', 'TRUE', '1'), false) AS is_key,
       CASE WHEN upper(regexp_replace(apply_on, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('SOURCE', 'TARGET', 'BOTH') THEN upper(regexp_replace(apply_on, '^[{ws}]+|[{ws}]+$', '', 'g')) ELSE 'BOTH' END AS apply_on,
       CASE WHEN coalesce(regexp_replace(parameters, '^[{ws}]+|[{ws}]+$', '', 'g'), '') = '' THEN '{}' ELSE regexp_replace(parameters, '^[{ws}]+|[{ws}]+$', '', 'g') END AS parameters,
       regexp_replace(cardinality, '^[{ws}]+|[{ws}]+$', '', 'g') AS cardinality
FROM column_map
WHERE coalesce(regexp_replace(source_column, '^[{ws}]+|[{ws}]+$', '', 'g'), '') <> '' AND coalesce(regexp_replace(target_column, '^[{ws}]+|[{ws}]+$', '', 'g'), '') <> ''
