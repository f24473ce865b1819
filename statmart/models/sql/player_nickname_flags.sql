SELECT line_id, run_date, player_id, player_name, nickname,
       if(regexp_matches(nickname, '[^ ]'), ' Has Nickname', ' No Nickname') AS nickname_flag
FROM dim_players
