SELECT window_start, window_start + INTERVAL 14 DAY AS window_end, count(*) AS row_count,
       count(*) FILTER (player_id IS NULL OR team_id IS NULL) AS null_key_rows,
       count(*) FILTER (least(pts, reb, ast, stl, blk, tov) < 0) AS negative_rows,
       count(*) FILTER (loaded_at < run_date) AS late_rows, max(loaded_at) AS newest_loaded_at
FROM (
    SELECT *, (loaded_at::DATE - dayofweek(loaded_at)::INT - unnest([0, 7]))::TIMESTAMP AS window_start
    FROM ${finite_fact}
    WHERE loaded_at IS NOT NULL
)
GROUP BY window_start
