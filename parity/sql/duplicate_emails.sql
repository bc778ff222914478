-- Users sharing an email once case and outer whitespace are ignored.
SELECT lower(regexp_replace(email_address, '^[{ws}]+|[{ws}]+$', '', 'g')) AS email_key, count(*) AS users, list_sort(list(id)) AS user_ids
FROM app_user WHERE email_address IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
