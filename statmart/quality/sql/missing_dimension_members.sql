WITH listings AS (
    SELECT 'dim_players' AS relation, player_id AS id, run_date, line_id, player_name AS last_label FROM dim_players
    UNION ALL SELECT 'dim_teams', team_id, run_date, line_id, team_abbreviation FROM dim_teams
), missing AS (
    SELECT if(column_name = 'player_id', 'dim_players', 'dim_teams') AS parent, run_date, missing_id,
           count(*) AS fact_rows
    FROM ${check_relationships}
    WHERE relation = 'fact_player_stats'
    GROUP BY column_name, run_date, missing_id
)
SELECT parent AS relation, m.run_date, missing_id, fact_rows, l.run_date AS last_listed, last_label
FROM missing m
LEFT JOIN listings l ON l.relation = parent AND l.id = missing_id AND l.run_date < m.run_date
QUALIFY row_number() OVER (PARTITION BY parent, m.run_date, missing_id ORDER BY l.run_date DESC, line_id) = 1
