-- Lookup resolved per source id by seq order.
WITH lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup)
SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id, row_number() OVER (PARTITION BY source_id ORDER BY seq) AS rn
  FROM lk WHERE source_id IS NOT NULL) WHERE rn = 1
