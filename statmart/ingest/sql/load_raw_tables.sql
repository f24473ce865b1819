SELECT * EXCLUDE (file_id, line_no, line_id, file_name, in_force, record_text, reason)
FROM ${accepted_records}
SEMI JOIN (SELECT league_id, max(run_date) AS run_date FROM ${delivery_log} WHERE refusal IS NULL GROUP BY league_id)
    USING (league_id, run_date)
