SELECT run_date, player_id, team_id, * EXCLUDE (run_date, player_id, team_id, production, impact),
       count(*) OVER same_key AS copies,
       count(DISTINCT [w_pct, mins, fg_pct, fg3_pct, ft_pct, reb, ast, stl, blk, tov, pts, plus_minus])
           OVER same_key > 1
           AS conflicting
FROM ${finite_fact}
WINDOW same_key AS (PARTITION BY run_date, player_id, team_id)
QUALIFY row_number() OVER (same_key ORDER BY line_id) = 1
