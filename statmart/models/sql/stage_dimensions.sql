SELECT 'stg_dim_players' AS view_name, * REPLACE (if(isfinite(age), age, NULL) AS age) FROM dim_players
UNION ALL BY NAME
SELECT 'stg_dim_teams' AS view_name, * FROM dim_teams
UNION ALL BY NAME
SELECT 'stg_dim_coaches' AS view_name, line_id, run_date, team_id, coach_id,
       first_name || ' ' || last_name AS coach_name
FROM dim_coaches
