WITH player_team AS (SELECT *, NULL AS run_date FROM ${player_team_scores})
SELECT * EXCLUDE (run_date) FROM ${ranked_team_summary}
