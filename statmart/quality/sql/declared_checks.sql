WITH keys AS (
    SELECT ['dim_players.player_id', 'dim_teams.team_id', 'dim_coaches.coach_id', 'stg_dim_players.player_id',
            'stg_dim_teams.team_id', 'stg_dim_coaches.coach_id', 'stg_fact_player_stats.player_id',
            'team_names.team_abbreviation'] AS names
)
SELECT 'unique' AS check_name, unnest(names) AS name FROM keys
UNION ALL
SELECT 'not_null', unnest(names || ['fact_player_stats.player_id', 'fact_player_stats.team_id',
                                    'stg_fact_player_stats.team_id', 'incremental.player_id',
                                    'incremental.team_id'])
FROM keys
UNION ALL
SELECT 'relationship', unnest(['fact_player_stats.player_id', 'fact_player_stats.team_id', 'dim_coaches.team_id'])
UNION ALL
SELECT 'min_zero', unnest(['stg_fact_player_stats.points', 'stg_fact_player_stats.rebounds',
       'mart.avg_total_points'])
