-- Mapping column names cleaned and folded for header matching.
SELECT rule_id,
  regexp_replace(regexp_replace(source_column, '[\x{200B}\x{FEFF}]', '', 'g'), '^[{ws}]+|[{ws}]+$', '', 'g') AS source_clean,
  regexp_replace(regexp_replace(target_column, '[\x{200B}\x{FEFF}]', '', 'g'), '^[{ws}]+|[{ws}]+$', '', 'g') AS target_clean,
  lower(regexp_replace(regexp_replace(source_column, '[\x{200B}\x{FEFF}]', '', 'g'), '^[{ws}]+|[{ws}]+$', '', 'g')) AS source_key,
  lower(regexp_replace(regexp_replace(target_column, '[\x{200B}\x{FEFF}]', '', 'g'), '^[{ws}]+|[{ws}]+$', '', 'g')) AS target_key
FROM column_map
