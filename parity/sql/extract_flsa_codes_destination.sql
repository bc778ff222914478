-- Destination FLSA code extract.
SELECT setting_id AS id, group_id AS dest_site_id, code AS flsa_code, value AS flsa_value
FROM group_setting WHERE kind = 'flsa_code' AND group_id IS NOT NULL
