-- Users left out of the employee extract and the first reason.
SELECT id, reason FROM (
  SELECT u.id, CASE
    WHEN u.org_unit_id IS NULL OR u.org_unit_id NOT IN (SELECT id FROM org_unit WHERE id IS NOT NULL) THEN 'unit_missing'
    WHEN u.role_id IS NULL THEN 'no_role'
    WHEN u.pay_code_id IS NULL THEN 'no_pay_code'
    WHEN u.employment_type IS NULL THEN 'type_missing'
    WHEN u.employment_type IN ('agency', 'contractor') THEN 'type_excluded'
    WHEN u.employment_status IS NULL OR u.employment_status NOT IN ('active', 'inactive', 'terminated') THEN 'status_excluded'
    WHEN u.employment_status = 'terminated' AND (u.end_date IS NULL OR u.end_date <= TIMESTAMP '2025-01-01 00:00:00') THEN 'terminated_before_cutoff'
    WHEN u.home_org_unit_id IS NOT NULL THEN 'home_unit_set'
    WHEN u.created_date > TIMESTAMP '2026-01-01 00:00:00' THEN 'created_after'
  END AS reason FROM app_user u) WHERE reason IS NOT NULL
