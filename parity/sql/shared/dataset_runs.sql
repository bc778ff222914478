-- One scorecard row per dataset of the mapping table.
cards AS (SELECT 'employees' AS dataset,
  count(*) FILTER (WHERE reconciliation_status = 'MATCH') AS matches,
  count(*) FILTER (WHERE reconciliation_status = 'MISMATCH') AS mismatches,
  count(*) FILTER (WHERE reconciliation_status = 'MISSING_IN_DEST') AS missing,
  count(*) FILTER (WHERE reconciliation_status = 'EXTRA_IN_DEST') AS extra, count(*) AS total FROM employees_rec UNION ALL
SELECT 'sites' AS dataset,
  count(*) FILTER (WHERE reconciliation_status = 'MATCH') AS matches,
  count(*) FILTER (WHERE reconciliation_status = 'MISMATCH') AS mismatches,
  count(*) FILTER (WHERE reconciliation_status = 'MISSING_IN_DEST') AS missing,
  count(*) FILTER (WHERE reconciliation_status = 'EXTRA_IN_DEST') AS extra, count(*) AS total FROM sites_rec UNION ALL
SELECT 'departments' AS dataset,
  count(*) FILTER (WHERE reconciliation_status = 'MATCH') AS matches,
  count(*) FILTER (WHERE reconciliation_status = 'MISMATCH') AS mismatches,
  count(*) FILTER (WHERE reconciliation_status = 'MISSING_IN_DEST') AS missing,
  count(*) FILTER (WHERE reconciliation_status = 'EXTRA_IN_DEST') AS extra, count(*) AS total FROM departments_rec UNION ALL
SELECT 'feature_flags' AS dataset,
  count(*) FILTER (WHERE reconciliation_status = 'MATCH') AS matches,
  count(*) FILTER (WHERE reconciliation_status = 'MISMATCH') AS mismatches,
  count(*) FILTER (WHERE reconciliation_status = 'MISSING_IN_DEST') AS missing,
  count(*) FILTER (WHERE reconciliation_status = 'EXTRA_IN_DEST') AS extra, count(*) AS total FROM feature_flags_rec UNION ALL
SELECT 'flsa_codes' AS dataset,
  count(*) FILTER (WHERE reconciliation_status = 'MATCH') AS matches,
  count(*) FILTER (WHERE reconciliation_status = 'MISMATCH') AS mismatches,
  count(*) FILTER (WHERE reconciliation_status = 'MISSING_IN_DEST') AS missing,
  count(*) FILTER (WHERE reconciliation_status = 'EXTRA_IN_DEST') AS extra, count(*) AS total FROM flsa_codes_rec UNION ALL
SELECT 'time_off_reasons' AS dataset,
  count(*) FILTER (WHERE reconciliation_status = 'MATCH') AS matches,
  count(*) FILTER (WHERE reconciliation_status = 'MISMATCH') AS mismatches,
  count(*) FILTER (WHERE reconciliation_status = 'MISSING_IN_DEST') AS missing,
  count(*) FILTER (WHERE reconciliation_status = 'EXTRA_IN_DEST') AS extra, count(*) AS total FROM time_off_reasons_rec),
scored AS (SELECT *, CASE WHEN total = 0 THEN 0.0 ELSE round_even(100.0 * matches / total, 1) END AS pct FROM cards),
{mapping_errors}
names AS (SELECT DISTINCT regexp_replace(dataset_name, '^[{ws}]+|[{ws}]+$', '', 'g') AS dataset FROM column_map WHERE regexp_replace(dataset_name, '^[{ws}]+|[{ws}]+$', '', 'g') IS NOT NULL),
runs AS (
  SELECT n.dataset,
    CASE WHEN v.error IS NULL THEN CASE WHEN s.mismatches = 0 AND s.missing = 0 THEN 'Passed' ELSE 'Failed' END END AS outcome,
    CASE WHEN v.error IS NULL THEN CAST(s.pct AS DOUBLE) END AS match_pct,
    CASE WHEN v.error IS NULL THEN s.matches END AS matches, CASE WHEN v.error IS NULL THEN s.mismatches END AS mismatches,
    CASE WHEN v.error IS NULL THEN s.missing END AS missing, CASE WHEN v.error IS NULL THEN s.extra END AS extra,
    CASE WHEN v.error IS NULL THEN s.total END AS total,
    CASE WHEN v.error IS NULL THEN 'Match: ' || s.matches || ' (' || printf('%.1f', s.pct) || '%)'
       || CASE WHEN s.mismatches <> 0 THEN ', Mismatch: ' || s.mismatches ELSE '' END
       || CASE WHEN s.missing <> 0 THEN ', Missing: ' || s.missing ELSE '' END
       || CASE WHEN s.extra <> 0 THEN ', Extra: ' || s.extra ELSE '' END END AS verdict,
    CASE WHEN v.error IS NOT NULL THEN 'MappingError: invalid mapping: ' || v.error END AS error
  FROM names n LEFT JOIN valid v ON v.dataset_name = n.dataset LEFT JOIN scored s ON s.dataset = n.dataset)
