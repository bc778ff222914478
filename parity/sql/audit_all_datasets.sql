-- Scorecards of every dataset in the mapping table.
{dataset_sides},
{dataset_runs}
SELECT * FROM runs
