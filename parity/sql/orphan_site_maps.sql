-- Site-map rows pointing at no person or no site.
SELECT * FROM (
  SELECT m.person_id, m.home_site_id, m.group_id, m.external_id,
         m.person_id NOT IN (SELECT person_id FROM person WHERE person_id IS NOT NULL) AS no_person,
         m.home_site_id IS NULL OR m.home_site_id NOT IN (SELECT group_id FROM org_group WHERE group_type = 'Site' AND group_id IS NOT NULL) AS no_site,
         count(*) AS copies
  FROM person_site_map m GROUP BY ALL)
WHERE no_person OR no_site
