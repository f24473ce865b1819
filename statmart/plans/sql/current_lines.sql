-- The latest weekly line per player and team.
SELECT *, min(run_date) OVER (PARTITION BY player_id, team_id) AS first_run
FROM ${weekly_lines}
QUALIFY run_date = max(run_date) OVER (PARTITION BY player_id, team_id)
