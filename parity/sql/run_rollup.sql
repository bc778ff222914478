-- Run roll-up over the multi-dataset scorecards.
{dataset_sides},
{dataset_runs}
SELECT count(*) AS datasets, count(*) FILTER (WHERE error IS NULL) AS succeeded,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       count(*) FILTER (WHERE error IS NULL AND outcome = 'Passed') AS passed,
       count(*) FILTER (WHERE error IS NULL AND outcome = 'Failed') AS failed_outcome FROM runs
