-- User rows delivered after a row with a newer updated_at, and by how much.
WITH u AS (SELECT id, updated_at, row_number() OVER () AS pos FROM app_user),
r AS (SELECT id, updated_at, max(updated_at) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier FROM u)
SELECT id, updated_at, CAST(floor((epoch_us(earlier) - epoch_us(updated_at)) / 1000000) AS BIGINT) AS lateness_seconds
FROM r WHERE earlier > updated_at
