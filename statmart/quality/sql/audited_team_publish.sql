SELECT team_id, max(run_date) FILTER (passes) AS published_run_date,
       coalesce(arg_max(n_rows, run_date) FILTER (passes), 0) AS published_rows,
       last(points ORDER BY run_date) FILTER (passes) AS published_points,
       count(*) FILTER (NOT passes) AS batches_refused
FROM (
    SELECT team_id, run_date, count(*) AS n_rows, sum(pts) AS points,
           count(fault) = 0 AND count(DISTINCT player_id) = count(*) AS passes
    FROM ${line_faults}
    WHERE team_id IS NOT NULL
    GROUP BY team_id, run_date
)
GROUP BY team_id
