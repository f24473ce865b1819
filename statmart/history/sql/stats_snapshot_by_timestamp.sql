WITH lines AS (
    SELECT * FROM ${finite_fact}
    WHERE player_id IS NOT NULL AND loaded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_date, player_id ORDER BY loaded_at DESC, line_id) = 1
)
SELECT * EXCLUDE (line_id, run_date, loaded_at, production, impact), loaded_at AS valid_from,
       lead(loaded_at) OVER (PARTITION BY player_id ORDER BY loaded_at) AS valid_to
FROM lines l
WHERE NOT EXISTS (FROM lines e
      WHERE e.player_id = l.player_id AND e.run_date < l.run_date AND e.loaded_at >= l.loaded_at)
