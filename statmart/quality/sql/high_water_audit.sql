WITH marks AS (
    SELECT run_date, (SELECT max(loaded_at) FROM fact_player_stats e WHERE e.run_date < r.run_date) AS high_water_mark
    FROM ${fact_runs} r
)
SELECT run_date, high_water_mark,
       count(*) FILTER (high_water_mark IS NULL OR loaded_at > high_water_mark) AS rows_taken,
       count(*) FILTER (loaded_at = high_water_mark) AS rows_equal,
       count(*) FILTER (loaded_at < high_water_mark) AS rows_older,
       count(*) FILTER (high_water_mark IS NOT NULL AND loaded_at IS NULL) AS rows_unstamped
FROM fact_player_stats JOIN marks USING (run_date)
GROUP BY run_date, high_water_mark
