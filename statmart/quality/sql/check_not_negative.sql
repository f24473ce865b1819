SELECT run_date, count(*) AS rows_checked,
       count(*) FILTER (least(pts, reb, ast, stl, blk, tov) < 0) AS num_of_invalid_records,
       if(num_of_invalid_records = 0, 'pass', 'fail') AS status
FROM ${finite_fact}
GROUP BY run_date
