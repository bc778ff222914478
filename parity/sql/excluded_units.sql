-- Units left out of the site extract and why.
SELECT id, CASE WHEN is_disabled IS NULL OR is_demo IS NULL OR is_archived IS NULL THEN 'flag_null'
                WHEN is_disabled THEN 'disabled' WHEN is_demo THEN 'demo' WHEN is_archived THEN 'archived' END AS reason
FROM org_unit
WHERE is_disabled IS NULL OR is_demo IS NULL OR is_archived IS NULL OR is_disabled OR is_demo OR is_archived
