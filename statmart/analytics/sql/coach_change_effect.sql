WITH coached AS (
    SELECT team_id, run_date, min(coach_id) AS coach, lag(min(coach_id)) OVER w AS old_coach,
           lag(run_date) OVER w AS before_run
    FROM dim_coaches
    WHERE team_id IS NOT NULL AND coach_id IS NOT NULL
    GROUP BY team_id, run_date
    WINDOW w AS (PARTITION BY team_id ORDER BY run_date)
), changes AS (
    SELECT team_id, min(run_date) AS changed_on, arg_min(old_coach, run_date) AS old_coach_id, coach AS new_coach_id,
           min(before_run) AS before_run, max(run_date) AS after_run
    FROM (SELECT *, count(*) FILTER (coach <> old_coach) OVER (PARTITION BY team_id ORDER BY run_date) AS spell
        FROM coached)
    WHERE spell > 0
    GROUP BY team_id, spell, coach
), lines AS (FROM ${weekly_lines} WHERE impact IS NOT NULL)
SELECT c.team_id, changed_on, old_coach_id, new_coach_id, count(b.player_id) AS players,
       sum(b.production) / sum(b.mins) AS impact_before,
       CASE WHEN sum(a.mins::DECIMAL(30, 9) - b.mins::DECIMAL(30, 9)) >= 1
            THEN sum(a.production - b.production) / sum(a.mins - b.mins) END AS impact_after
FROM changes c
LEFT JOIN (lines b JOIN lines a ON a.team_id = b.team_id AND a.player_id = b.player_id)
    ON b.team_id = c.team_id AND b.run_date = c.before_run AND a.run_date = c.after_run
GROUP BY c.team_id, changed_on, old_coach_id, new_coach_id
