SELECT team_abbreviation, count(DISTINCT team_id) AS teams, min(run_date) AS first_run, max(run_date) AS last_run,
       (SELECT if(count(DISTINCT team_name) = 1, min(team_name), NULL)
        FROM team_names n
        WHERE upper(trim(n.team_abbreviation, ' ')) = upper(trim(t.team_abbreviation, ' ')) AND team_name != ''
       ) AS suggested_name
FROM dim_teams t
ANTI JOIN (FROM team_names WHERE team_name != '') USING (team_abbreviation)
WHERE team_abbreviation IS NOT NULL
GROUP BY team_abbreviation
