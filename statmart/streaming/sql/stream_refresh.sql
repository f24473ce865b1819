SELECT * EXCLUDE (run_date)
FROM ${delivered_winners}
QUALIFY run_date = max(run_date) OVER (PARTITION BY player_id, team_id, coach_id)
