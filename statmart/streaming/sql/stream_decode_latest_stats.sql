SELECT player_id, team_id, run_date, response_id, player_name, team_abbreviation,
       w_pct, mins, fg_pct, fg3_pct, ft_pct, reb, ast, stl, blk, tov, pts, plus_minus
FROM ${decode_stats_resultset}
WHERE player_id IS NOT NULL AND team_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY player_id, team_id ORDER BY run_date DESC, response_id, row_no) = 1
