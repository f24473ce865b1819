SELECT league_id, run_date, count(arrived)::INT AS files_present, min(arrived) AS first_file_at,
       if(files_present = 4, max(arrived), NULL) AS ready_at,
       CASE WHEN ready_at IS NULL THEN 'incomplete'
            WHEN ready_at <= first_file_at + INTERVAL 480 SECOND THEN 'on_time' ELSE 'late' END AS status
FROM (SELECT DISTINCT league_id, run_date FROM landing_files)
LEFT JOIN (
    SELECT league_id, run_date, min(modified_at) AS arrived
    FROM ${expected_uploads}
    WHERE modified_at >= run_date
    GROUP BY league_id, run_date, file_name
) USING (league_id, run_date)
GROUP BY league_id, run_date
