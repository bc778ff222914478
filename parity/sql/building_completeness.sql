-- Buildings and missing address data per destination site.
SELECT s.group_id AS site_id, count(b.location_id) AS buildings,
       count(b.location_id) FILTER (WHERE b.zip IS NULL) AS missing_zip,
       count(b.location_id) FILTER (WHERE b.phone_number IS NULL) AS missing_phone
FROM org_group s LEFT JOIN building b ON b.site_id = s.group_id AND b.location_type = 'Building'
WHERE s.group_type = 'Site' GROUP BY s.group_id
