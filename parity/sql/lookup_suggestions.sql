-- Lookup rows to add for users missing from the lookup.
WITH lk AS (SELECT seq, regexp_replace(entity, '^[{ws}]+|[{ws}]+$', '', 'g') AS entity, regexp_replace(source_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS source_id, regexp_replace(destination_id, '^[{ws}]+|[{ws}]+$', '', 'g') AS destination_id FROM id_lookup),
pairs AS (SELECT DISTINCT u.id AS user_id, m.person_id
          FROM app_user u JOIN person_site_map m ON m.external_id = CAST(u.id AS VARCHAR)
          WHERE CAST(u.id AS VARCHAR) NOT IN (SELECT source_id FROM lk WHERE source_id IS NOT NULL)
            AND m.person_id IN (SELECT person_id FROM person))
SELECT user_id, person_id, count(*) OVER (PARTITION BY user_id) AS candidates FROM pairs
