SELECT run_date, player_id, team_id, (run_date - lag(run_date) OVER w)::INT AS days_covered,
       mins - lag(mins, 1, 0) OVER w AS mins_added,
       pts - lag(pts, 1, 0) OVER w AS pts_added,
       reb - lag(reb, 1, 0) OVER w AS reb_added,
       ast - lag(ast, 1, 0) OVER w AS ast_added,
       stl - lag(stl, 1, 0) OVER w AS stl_added,
       blk - lag(blk, 1, 0) OVER w AS blk_added,
       tov - lag(tov, 1, 0) OVER w AS tov_added,
       least(mins_added, pts_added, reb_added, ast_added, stl_added, blk_added, tov_added, 0) < 0 AS revised_down
FROM ${weekly_lines}
WINDOW w AS (PARTITION BY player_id, team_id ORDER BY run_date)
