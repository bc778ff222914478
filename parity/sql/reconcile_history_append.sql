-- History after appending one run id twice: one set of rows.
{dataset_sides},
{dataset_runs}
SELECT 'nightly' AS run_id, dataset, outcome, match_pct, total, error FROM runs
