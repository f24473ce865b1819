-- The rows of the checked sets, with their cells in the order of the needed headers.
SELECT source, response_id, run_date, set_no::INT AS set_no, row_no::INT AS row_no, needed,
       len(all_cells) <> len(headers) AS ragged,
       [all_cells[list_position(headers, header)] FOR header IN needed] AS cells
FROM (SELECT * EXCLUDE (row_set), unnest(row_set) AS all_cells, generate_subscripts(row_set, 1) AS row_no
      FROM ${checked_sets})
