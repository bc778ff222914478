-- Every app_user value as canonical text.
SELECT CAST(id AS VARCHAR) AS id, CAST(org_unit_id AS VARCHAR) AS org_unit_id,
       CAST(home_org_unit_id AS VARCHAR) AS home_org_unit_id, email_address, first_name, last_name,
       CAST(role_id AS VARCHAR) AS role_id, CAST(pay_code_id AS VARCHAR) AS pay_code_id,
       employment_status, employment_type, CAST(end_date AS VARCHAR) AS end_date,
       CAST(created_date AS VARCHAR) AS created_date, CAST(updated_at AS VARCHAR) AS updated_at
FROM app_user
