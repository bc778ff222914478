-- Source ids with two or more distinct destinations (null counts as one).
WITH lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup)
SELECT source_id, count(*) AS rows, count(DISTINCT destination_id) AS destinations
FROM lk WHERE source_id IS NOT NULL GROUP BY source_id
HAVING count(DISTINCT destination_id) + max(CASE WHEN destination_id IS NULL THEN 1 ELSE 0 END) >= 2
