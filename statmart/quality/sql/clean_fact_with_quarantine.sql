SELECT line_id, run_date, player_id, team_id, if(reason IS NULL, 'clean', 'quarantine') AS destination, reason
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_date, player_id, team_id, fault ORDER BY line_id) AS turn,
           coalesce(fault, CASE WHEN turn > 1 THEN 'repeated_key' END) AS reason
    FROM ${line_faults}
)
