-- Origin FLSA code extract.
SELECT group_id AS origin_group_id, org_unit_id AS origin_site_id, vendor_code AS flsa_code,
       CASE WHEN regexp_matches(trim(internal_code), '^[+-]?[0-9]+$')
            THEN TRY_CAST(trim(internal_code) AS INTEGER) - 1 END AS flsa_value
FROM integration_mapping
WHERE mapping_type_id = 19 AND org_unit_id IS NOT NULL AND group_id IS NOT NULL
