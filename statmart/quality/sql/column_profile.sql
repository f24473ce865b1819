SELECT run_date, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(cell) - count(number) AS nonfinite_count, count(*) FILTER (number < 0) AS negative_count,
       count(DISTINCT number) AS distinct_count, min(number) AS min_value, max(number) AS max_value,
       avg(number) AS mean_value
FROM (
    SELECT *, if(isfinite(cell), cell, NULL) AS number
    FROM fact_player_stats UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (w_pct, mins, fg_pct, fg3_pct, ft_pct, reb, ast, stl, blk, tov, pts, plus_minus)
    )
)
GROUP BY run_date, column_name
