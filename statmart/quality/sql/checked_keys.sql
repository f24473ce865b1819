-- Every value of the raw key columns that have a declared check.
SELECT 'fact_player_stats' AS relation, 'player_id' AS column_name, run_date, line_id, player_id::VARCHAR AS key_value
FROM fact_player_stats
UNION ALL SELECT 'fact_player_stats', 'team_id', run_date, line_id, team_id FROM fact_player_stats
UNION ALL SELECT 'dim_players', 'player_id', run_date, line_id, player_id FROM dim_players
UNION ALL SELECT 'dim_teams', 'team_id', run_date, line_id, team_id FROM dim_teams
UNION ALL SELECT 'dim_coaches', 'coach_id', run_date, line_id, coach_id FROM dim_coaches
UNION ALL SELECT 'team_names', 'team_abbreviation', NULL, NULL, team_abbreviation FROM team_names
