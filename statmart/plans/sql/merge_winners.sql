-- Per run and merge key, the winner among the enriched rows that pass the run's high-water mark.
SELECT e.* EXCLUDE (line_id, run_date, delivery_order), e.run_date
FROM ${enriched_rows} e
JOIN ${high_water_audit} m ON m.run_date = e.run_date
WHERE m.high_water_mark IS NULL OR e.loaded_at > m.high_water_mark
QUALIFY row_number() OVER (
    PARTITION BY e.run_date, player_id, team_id, coach_id ORDER BY loaded_at DESC NULLS LAST, delivery_order
) = 1
