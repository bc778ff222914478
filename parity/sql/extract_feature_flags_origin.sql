-- Origin feature-flag extract.
SELECT org_unit_id AS origin_site_id, name AS feature_flag
FROM unit_entry WHERE kind = 'feature_flag' AND org_unit_id IS NOT NULL
