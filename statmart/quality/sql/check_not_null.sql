SELECT relation, column_name, run_date, line_id FROM ${checked_keys} WHERE key_value IS NULL
