SELECT league_id, run_date, table_name, count(file_id) AS files,
       coalesce(max(strlen(csv_text)) FILTER (in_force), 0) AS bytes,
       CASE WHEN files = 0 THEN 'missing' WHEN max(modified_at) < run_date THEN 'stale' ELSE 'ready' END AS status
FROM (
    SELECT league_id, run_date, unnest(['fact_player_stats', 'dim_players', 'dim_teams', 'dim_coaches']) AS table_name
    FROM (SELECT DISTINCT league_id FROM landing_files), (SELECT DISTINCT run_date FROM landing_files)
)
LEFT JOIN ${expected_uploads} USING (league_id, run_date, table_name)
GROUP BY league_id, run_date, table_name
