-- The first delivered row per run, player and team.
SELECT *, [w_pct, mins, fg_pct, fg3_pct, ft_pct, reb, ast, stl, blk, tov, pts, plus_minus] AS measures
FROM ${finite_fact}
WHERE player_id IS NOT NULL AND team_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_date, player_id, team_id ORDER BY line_id) = 1
