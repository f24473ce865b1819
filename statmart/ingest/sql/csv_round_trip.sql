SELECT line_id, run_date, player_id, nullif(player_name, '') AS player_name, nullif(nickname, '') AS nickname,
       if(isfinite(age), age, NULL) AS age
FROM dim_players
