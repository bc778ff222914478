-- Destination site extract: company, link, site, building.
SELECT s.group_id AS dest_site_id, s.name AS site_name, b.name, b.abbreviation, b.time_zone AS timezone,
       b.street, b.city, b.state, b.zip, b.phone_number AS phonenumber
FROM org_group_map l
JOIN org_group c ON c.group_id = l.group_id AND c.group_type = 'Company'
JOIN org_group s ON s.group_id = l.related_group_id AND s.group_type = 'Site'
JOIN building b ON b.site_id = s.group_id AND b.location_type = 'Building'
WHERE l.relationship_type_id IN (1, 2, 3)
