WITH listings AS (
    SELECT team_id, run_date, list(DISTINCT coach_id) AS coaches, lag(list(DISTINCT coach_id), 1, []) OVER w AS earlier,
           lag(run_date) OVER w AS previous_run_date
    FROM dim_coaches
    WHERE team_id IS NOT NULL AND coach_id IS NOT NULL
    GROUP BY team_id, run_date
    WINDOW w AS (PARTITION BY team_id ORDER BY run_date)
)
SELECT team_id, run_date, coach_id, if(list_contains(coaches, coach_id), 'appointed', 'left') AS event,
       previous_run_date
FROM (SELECT *, unnest(coaches || earlier) AS coach_id FROM listings)
WHERE list_contains(coaches, coach_id) <> list_contains(earlier, coach_id)
