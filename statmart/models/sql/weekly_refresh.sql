WITH landed AS (SELECT *, 0 AS line_id, run_date::TIMESTAMP AS loaded_at FROM ${extract_to_landing}),
fact_player_stats AS (FROM landed WHERE table_name = 'fact_player_stats'),
dim_players AS (FROM landed WHERE table_name = 'dim_players'),
dim_teams AS (FROM landed WHERE table_name = 'dim_teams'),
dim_coaches AS (FROM landed WHERE table_name = 'dim_coaches')
SELECT * FROM ${build_marts}
