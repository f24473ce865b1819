WITH lines AS ${decode_stats_resultset}
SELECT table_name, run_date, player_id, team_id, coach_id, nullif(player_name, '') AS player_name,
       nullif(nickname, '') AS nickname, age, nullif(team_abbreviation, '') AS team_abbreviation,
       nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       w_pct, mins, fg_pct, fg3_pct, ft_pct, reb, ast, stl, blk, tov, pts, plus_minus
FROM (
    SELECT 'fact_player_stats' AS table_name, * EXCLUDE (player_name, nickname, age, team_abbreviation) FROM lines
    QUALIFY row_number() OVER (PARTITION BY run_date, player_id, team_id ORDER BY response_id, row_no) = 1
    UNION ALL BY NAME
    SELECT 'dim_players' AS table_name, run_date, player_id, player_name, nickname, age FROM lines
    QUALIFY row_number() OVER (PARTITION BY run_date, player_id ORDER BY response_id, row_no) = 1
    UNION ALL BY NAME
    SELECT 'dim_teams' AS table_name, run_date, team_id, team_abbreviation FROM lines
    QUALIFY row_number() OVER (PARTITION BY run_date, team_id ORDER BY response_id, row_no) = 1
    UNION ALL BY NAME
    SELECT 'dim_coaches' AS table_name, * FROM ${decode_coach_resultsets} WHERE coach_type = 'Head Coach'
    QUALIFY row_number() OVER (PARTITION BY run_date, coach_id, team_id ORDER BY response_id, set_no, row_no) = 1
)
