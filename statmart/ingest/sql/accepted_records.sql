-- The records of all deliveries that load, numbered in the order of file and line.
SELECT *, row_number() OVER (ORDER BY file_id, line_no) AS line_id
FROM ${uploaded_records}
SEMI JOIN (FROM ${delivery_log} WHERE refusal IS NULL) USING (league_id, run_date)
WHERE in_force
