SELECT * FROM (
    SELECT 'fact_player_stats' AS relation, 'player_id' AS column_name, run_date, line_id, player_id AS missing_id
    FROM fact_player_stats ANTI JOIN dim_players USING (run_date, player_id)
    UNION ALL
    SELECT 'fact_player_stats', 'team_id', run_date, line_id, team_id
    FROM fact_player_stats ANTI JOIN dim_teams USING (run_date, team_id)
    UNION ALL
    SELECT 'dim_coaches', 'team_id', run_date, line_id, team_id
    FROM dim_coaches ANTI JOIN dim_teams USING (run_date, team_id)
)
WHERE missing_id IS NOT NULL
