-- What each run of the accepted deliveries merges into the incremental table.
WITH landed AS ${accepted_records},
fact_player_stats AS (FROM landed WHERE table_name = 'fact_player_stats'),
dim_players AS (FROM landed WHERE table_name = 'dim_players'),
dim_teams AS (FROM landed WHERE table_name = 'dim_teams'),
dim_coaches AS (FROM landed WHERE table_name = 'dim_coaches')
SELECT * FROM ${merge_winners}
