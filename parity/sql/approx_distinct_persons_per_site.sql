-- Distinct persons per home site (exact).
SELECT home_site_id, count(DISTINCT person_id) AS persons FROM person_site_map
WHERE home_site_id IS NOT NULL GROUP BY 1
