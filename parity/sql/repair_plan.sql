-- The first fitting repair of every origin employee that is missing or differs.
{dataset_sides},
held AS (SELECT person_id AS pid, count(DISTINCT _h) AS kinds, min(_h) AS h, min(dest_site_id) AS s, min(email) AS m,
                min(full_name) AS f, min(record_count) AS r FROM employees_ah GROUP BY 1),
j AS (SELECT e.*, held.*, EXISTS (SELECT 1 FROM person p WHERE p.person_id = e.person_id) AS person_exists,
             EXISTS (SELECT 1 FROM person p WHERE lower(p.person_id) = lower(e.person_id)) AS any_case,
             EXISTS (SELECT 1 FROM org_group g WHERE g.group_type = 'Site' AND g.group_id = e.dest_site_id) AS site_exists,
             (SELECT count(*) FROM employees_e o WHERE o.person_id = e.person_id) AS sharing
      FROM employees_eh e LEFT JOIN held ON pid = e.person_id WHERE pid IS NULL OR kinds > 1 OR h <> e._h),
a AS (SELECT *, CASE WHEN person_id IS NULL OR (any_case AND NOT person_exists) OR NOT site_exists THEN 'map'
                     WHEN full_name IS NULL OR sharing > 1 OR kinds > 1 THEN 'review' WHEN pid IS NOT NULL THEN 'update'
                     WHEN person_exists THEN 'assign' ELSE 'create' END AS action FROM j)
SELECT CAST(_origin_employee_id AS BIGINT) AS employee_id, person_id, action, dest_site_id, email, full_name,
       CASE WHEN action = 'update' THEN list_filter([
         CASE WHEN dest_site_id IS DISTINCT FROM s THEN 'dest_site_id' END, CASE WHEN email IS DISTINCT FROM m THEN 'email' END,
         CASE WHEN full_name IS DISTINCT FROM f THEN 'full_name' END, CASE WHEN record_count IS DISTINCT FROM r THEN 'record_count' END],
         lambda x: x IS NOT NULL) ELSE [] END AS differing FROM a
