-- Each distinct fact line with the first fault of its own.
SELECT *, CASE
    WHEN player_id IS NULL OR team_id IS NULL THEN 'null_key'
    WHEN NOT EXISTS (FROM dim_players p WHERE p.run_date = f.run_date AND p.player_id = f.player_id)
        THEN 'unknown_player'
    WHEN NOT EXISTS (FROM dim_teams t WHERE t.run_date = f.run_date AND t.team_id = f.team_id) THEN 'unknown_team'
    WHEN least(pts, reb, ast, stl, blk, tov) < 0 THEN 'negative_measure' END AS fault
FROM (SELECT DISTINCT * FROM ${finite_fact}) f
