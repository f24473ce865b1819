-- The uploads under one of the four expected names, and whether each is the one in force.
SELECT *, replace(file_name, '.csv', '') AS table_name,
       row_number() OVER (PARTITION BY league_id, run_date, file_name ORDER BY modified_at DESC, file_id DESC) = 1
           AS in_force
FROM landing_files
WHERE file_name IN ('fact_player_stats.csv', 'dim_players.csv', 'dim_teams.csv', 'dim_coaches.csv')
