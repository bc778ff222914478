-- Destination employee extract: persons with home-site maps, fan-out collapsed.
SELECT dest_site_id, email, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
       person_id, CAST(1 AS BIGINT) AS record_count
FROM (SELECT DISTINCT m.home_site_id AS dest_site_id, p.email, m.external_id, p.first_name, p.last_name, p.person_id
      FROM person p JOIN person_site_map m ON p.person_id = m.person_id
      WHERE m.home_site_id IN (SELECT group_id FROM org_group WHERE group_type = 'Site'))
