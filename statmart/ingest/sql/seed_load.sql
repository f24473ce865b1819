WITH loaded AS (
    SELECT nullif(team_abbreviation, '') AS team_abbreviation, nullif(team_name, '') AS team_name FROM team_names
)
SELECT *,
       CASE WHEN team_abbreviation IS NULL THEN 'null_code'
            WHEN count(*) OVER (PARTITION BY team_abbreviation) > 1 THEN 'repeated_code' END AS problem,
       (SELECT count(DISTINCT team_id) FROM dim_teams t WHERE t.team_abbreviation = loaded.team_abbreviation) AS teams
FROM loaded
