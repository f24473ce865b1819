WITH files AS (
    SELECT league_id, run_date, modified_at, coalesce(bad, 0) AS bad
    FROM ${expected_uploads}
    LEFT JOIN (SELECT file_id, count(*) AS bad FROM ${csv_rejected_records} GROUP BY file_id) USING (file_id)
    WHERE in_force
)
SELECT league_id, run_date,
       CASE WHEN count(bad) < 4 THEN 'incomplete' WHEN min(modified_at) < run_date THEN 'stale'
            WHEN sum(bad) > 0 THEN 'bad_record' END AS refusal,
       coalesce(sum(bad), 0)::BIGINT AS bad_records
FROM (SELECT DISTINCT league_id, run_date FROM landing_files) LEFT JOIN files USING (league_id, run_date)
GROUP BY league_id, run_date
