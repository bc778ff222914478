-- The id lookup with every text cell trimmed.
SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup
