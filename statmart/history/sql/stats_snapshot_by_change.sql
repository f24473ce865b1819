SELECT * EXCLUDE (line_id, run_date, production, impact, measures), run_date AS valid_from,
       lead(run_date) OVER (PARTITION BY player_id, team_id ORDER BY run_date) AS valid_to
FROM (
    SELECT * FROM ${weekly_lines}
    QUALIFY measures IS DISTINCT FROM lag(measures) OVER (PARTITION BY player_id, team_id ORDER BY run_date)
)
