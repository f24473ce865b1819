WITH runs AS (
    SELECT run_date, row_number() OVER (ORDER BY run_date) AS run_no FROM ${fact_runs}
), totals AS (
    SELECT player_id, run_date, run_no, round(sum(mins), 6) AS mins
    FROM ${weekly_lines} JOIN runs USING (run_date)
    GROUP BY player_id, run_date, run_no
), spells AS (
    SELECT player_id, min(run_date) AS idle_since, max(run_date) AS last_idle_run, count(*) - 1 AS runs_missed,
           max(run_no) AS last_no
    FROM (SELECT *, run_no - row_number() OVER (PARTITION BY player_id, mins ORDER BY run_no) AS island FROM totals)
    WHERE mins IS NOT NULL
    GROUP BY player_id, mins, island
    HAVING count(*) > 1
)
SELECT * EXCLUDE (last_no),
       CASE WHEN last_no = (SELECT max(run_no) FROM runs) THEN 'ongoing'
            WHEN EXISTS (FROM totals t WHERE t.player_id = s.player_id AND t.run_no = s.last_no + 1) THEN 'ended'
            ELSE 'dropped_out' END AS status
FROM spells s
