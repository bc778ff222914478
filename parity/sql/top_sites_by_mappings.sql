-- Ten home sites with the most site-map rows (ties by site id).
SELECT home_site_id, count(*) AS rows FROM person_site_map WHERE home_site_id IS NOT NULL
GROUP BY 1 ORDER BY rows DESC, home_site_id LIMIT 10
