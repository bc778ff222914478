-- Persons with several site-map rows.
SELECT person_id, count(*) AS map_rows,
       count(DISTINCT (person_id, home_site_id, group_id, external_id)) AS distinct_rows,
       count(DISTINCT home_site_id) AS distinct_sites, count(DISTINCT external_id) AS distinct_external_ids
FROM person_site_map GROUP BY person_id HAVING count(*) > 1
