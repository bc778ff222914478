-- Lookup resolved to the most frequent destination (ties: smallest).
WITH lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
c AS (SELECT source_id, destination_id, count(*) AS n FROM lk WHERE source_id IS NOT NULL GROUP BY ALL)
SELECT source_id, destination_id FROM (
  SELECT source_id, destination_id,
         row_number() OVER (PARTITION BY source_id
                            ORDER BY destination_id IS NULL, n DESC, destination_id) AS rn
  FROM c) WHERE rn = 1
