SELECT line_id, run_date, column_name, bad_value, if(bad_value < 0, 'below', 'above') AS side
FROM ${finite_fact} UNPIVOT (bad_value FOR column_name IN (pts, reb, w_pct, fg_pct, fg3_pct, ft_pct))
WHERE bad_value < 0 OR (bad_value > 1 AND column_name LIKE '%pct')
