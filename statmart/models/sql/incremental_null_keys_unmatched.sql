SELECT *
FROM ${merge_winners}
QUALIFY run_date = max(run_date) OVER (PARTITION BY player_id, team_id, coach_id)
     OR player_id IS NULL OR team_id IS NULL OR coach_id IS NULL
