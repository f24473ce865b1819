SELECT file_id, line_no, league_id, run_date, player_id, team_id,
       w_pct, mins, fg_pct, fg3_pct, ft_pct, reb, ast, stl, blk, tov, pts, plus_minus, loaded_at
FROM ${uploaded_records}
WHERE table_name = 'fact_player_stats' AND in_force AND reason IS NULL
