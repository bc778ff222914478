-- User changes per day of change time.
SELECT CAST(updated_at AS DATE) AS day, count(*) AS changes,
       count(*) FILTER (WHERE employment_status = 'terminated') AS terminated, count(DISTINCT id) AS users
FROM app_user GROUP BY 1
