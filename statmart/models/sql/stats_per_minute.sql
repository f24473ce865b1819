SELECT line_id, run_date, player_id, team_id, mins AS minutes_played, w_pct AS win_percentage, pts AS points,
       ast AS assists, stl AS steals, blk AS blocks, tov AS turnovers, reb AS rebounds,
       if(mins > 0, pts / mins, NULL) AS points_per_minute,
       if(mins > 0, reb / mins, NULL) AS rebounds_per_minute,
       if(mins > 0, ast / mins, NULL) AS assists_per_minute,
       if(mins > 0, stl / mins, NULL) AS steals_per_minute,
       if(mins > 0, blk / mins, NULL) AS blocks_per_minute,
       impact AS player_impact_score, loaded_at
FROM ${finite_fact}
