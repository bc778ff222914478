-- Destination feature-flag extract for feature shift_swap.
WITH lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
guid AS (SELECT destination_id AS g FROM lk WHERE entity = 'feature' AND source_id = 'shift_swap' ORDER BY seq LIMIT 1)
SELECT group_id AS dest_site_id, enabled AS feature_flag
FROM group_setting WHERE kind = 'feature_flag' AND code = (SELECT g FROM guid) AND group_id IS NOT NULL
