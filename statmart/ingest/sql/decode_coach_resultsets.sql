SELECT response_id, set_no, row_no, run_date, try_cast(cells[1] AS BIGINT) AS team_id,
       try_cast(cells[2] AS BIGINT) AS coach_id, cells[3] AS first_name, cells[4] AS last_name, cells[5] AS coach_type
FROM ${checked_rows}
ANTI JOIN ${payload_quarantine} USING (source, response_id)
WHERE source = 'roster'
