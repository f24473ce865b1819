WITH player_team AS (SELECT *, NULL AS run_date FROM ${scored_stats} LEFT JOIN team_names USING (team_abbreviation))
SELECT * EXCLUDE (run_date) FROM ${ranked_team_summary}
