-- Origin and destination input rows per dataset.
{dataset_sides}
SELECT 'employees' AS dataset, (SELECT count(*) FROM employees_o) AS origin_rows, (SELECT count(*) FROM employees_d) AS destination_rows UNION ALL
SELECT 'sites' AS dataset, (SELECT count(*) FROM sites_o) AS origin_rows, (SELECT count(*) FROM sites_d) AS destination_rows UNION ALL
SELECT 'departments' AS dataset, (SELECT count(*) FROM departments_o) AS origin_rows, (SELECT count(*) FROM departments_d) AS destination_rows UNION ALL
SELECT 'feature_flags' AS dataset, (SELECT count(*) FROM feature_flags_o) AS origin_rows, (SELECT count(*) FROM feature_flags_d) AS destination_rows UNION ALL
SELECT 'flsa_codes' AS dataset, (SELECT count(*) FROM flsa_codes_o) AS origin_rows, (SELECT count(*) FROM flsa_codes_d) AS destination_rows UNION ALL
SELECT 'time_off_reasons' AS dataset, (SELECT count(*) FROM time_off_reasons_o) AS origin_rows, (SELECT count(*) FROM time_off_reasons_d) AS destination_rows
