-- What keeps a dataset's mapping from running.
valid AS (SELECT * FROM (WITH m AS (SELECT rule_id, regexp_replace(dataset_name, '^[{ws}]+|[{ws}]+$', '', 'g') AS dataset_name, regexp_replace(source_column, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_column,
       lower(regexp_replace(target_column, '^[{ws}]+|[{ws}]+$', '', 'g')) AS target_column,
       CASE WHEN coalesce(regexp_replace(rule_type, '^[{ws}]+|[{ws}]+$', '', 'g'), '') = '' THEN 'direct' ELSE lower(regexp_replace(rule_type, '^[{ws}]+|[{ws}]+$', '', 'g')) END AS rule_type,
       coalesce(upper(regexp_replace(is_key, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('Y', 'YES', 'TRUE', '1'), false) AS is_key,
       CASE WHEN upper(regexp_replace(apply_on, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('SOURCE', 'TARGET', 'BOTH') THEN upper(regexp_replace(apply_on, '^[{ws}]+|[{ws}]+$', '', 'g')) ELSE 'BOTH' END AS apply_on,
       CASE WHEN coalesce(regexp_replace(parameters, '^[{ws}]+|[{ws}]+$', '', 'g'), '') = '' THEN '{}' ELSE regexp_replace(parameters, '^[{ws}]+|[{ws}]+$', '', 'g') END AS parameters,
       regexp_replace(cardinality, '^[{ws}]+|[{ws}]+$', '', 'g') AS cardinality
FROM column_map
WHERE coalesce(regexp_replace(source_column, '^[{ws}]+|[{ws}]+$', '', 'g'), '') <> '' AND coalesce(regexp_replace(target_column, '^[{ws}]+|[{ws}]+$', '', 'g'), '') <> ''),
f AS (SELECT dataset_name, target_column, is_key,
             rule_type NOT IN ('direct', 'bool_to_int', 'idmap', 'strip_prefix') AS bad_rule,
             NOT coalesce(CASE WHEN json_valid(parameters) THEN json_type(parameters) = 'OBJECT' END, false) AS bad_json,
             CASE WHEN json_valid(parameters) THEN CASE WHEN json_type(parameters) = 'OBJECT' THEN parameters END END AS p,
             rule_type = 'idmap' AS is_idmap FROM m),
g AS (SELECT dataset_name, target_column, is_key, bad_rule, bad_json,
             is_idmap AND p IS NOT NULL AND (coalesce(regexp_replace(json_extract_string(p, '$.lookup_column'), '^[{ws}]+|[{ws}]+$', '', 'g'), '') = ''
                                             OR coalesce(regexp_replace(json_extract_string(p, '$.return_column'), '^[{ws}]+|[{ws}]+$', '', 'g'), '') = '') AS bad_idmap,
             is_idmap AND p IS NOT NULL AND json_extract_string(p, '$.dedupe') IS NOT NULL
               AND lower(regexp_replace(json_extract_string(p, '$.dedupe'), '^[{ws}]+|[{ws}]+$', '', 'g')) NOT IN ('first', 'last', 'most_common') AS bad_dedupe FROM f),
a AS (SELECT dataset_name, count(*) AS rules, count(*) FILTER (WHERE is_key) AS keys, bool_or(bad_rule) AS bad_rule,
             bool_or(bad_json) AS bad_json, bool_or(bad_idmap) AS bad_idmap, bool_or(bad_dedupe) AS bad_dedupe,
             count(target_column) - count(DISTINCT target_column) AS repeats FROM g GROUP BY 1),
e AS (SELECT *, CASE WHEN keys = 0 THEN 'no key column' WHEN bad_rule THEN 'unknown rule type'
                     WHEN bad_json THEN 'parameters are not a JSON object'
                     WHEN bad_idmap THEN 'idmap without lookup_column or return_column'
                     WHEN bad_dedupe THEN 'unknown dedupe strategy' WHEN repeats > 0 THEN 'target column mapped twice' END AS error FROM a)
SELECT dataset_name, rules, keys, error IS NULL AS valid, error FROM e
)),
