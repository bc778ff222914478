-- bool_to_int of the three unit flags.
SELECT id,
  CASE WHEN upper(regexp_replace(CASE WHEN is_disabled THEN 'True' WHEN NOT is_disabled THEN 'False' END, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('TRUE', '1') THEN 1 ELSE 0 END AS is_disabled,
  CASE WHEN upper(regexp_replace(CASE WHEN is_demo THEN 'True' WHEN NOT is_demo THEN 'False' END, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('TRUE', '1') THEN 1 ELSE 0 END AS is_demo,
  CASE WHEN upper(regexp_replace(CASE WHEN is_archived THEN 'True' WHEN NOT is_archived THEN 'False' END, '^[{ws}]+|[{ws}]+$', '', 'g')) IN ('TRUE', '1') THEN 1 ELSE 0 END AS is_archived
FROM org_unit
