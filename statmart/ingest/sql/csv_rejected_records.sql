SELECT file_id, line_no, file_name, reason, record_text FROM ${uploaded_records} WHERE reason IS NOT NULL
