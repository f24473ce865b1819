WITH listed AS (
    SELECT * FROM (SELECT *, dense_rank() OVER (ORDER BY run_date DESC) AS runs_from_end FROM dim_coaches)
    WHERE team_id IS NOT NULL AND coach_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, team_id, coach_id ORDER BY line_id) = 1
)
SELECT team_id, coach_id, last(first_name || ' ' || last_name ORDER BY run_date) AS coach_name,
       min(run_date) AS first_run,
       max(run_date) AS last_run, count(*) AS runs, min(runs_from_end) = 1 AS is_current
FROM (SELECT *, runs_from_end + row_number() OVER (PARTITION BY team_id, coach_id ORDER BY run_date) AS stretch
      FROM listed)
GROUP BY team_id, coach_id, stretch
