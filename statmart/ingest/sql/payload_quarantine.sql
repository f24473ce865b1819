WITH cells AS (SELECT source, response_id, ragged, unnest(needed) AS header, unnest(cells) AS cell
    FROM ${checked_rows}),
responses AS ${parsed_responses},
faults AS (
    SELECT source, response_id, 1 AS fault FROM responses WHERE result_sets IS NULL
    UNION SELECT source, response_id, 2 FROM responses WHERE source = 'stats' AND len(result_sets) = 0
    UNION SELECT source, response_id, 3 FROM ${checked_sets} WHERE NOT list_has_all(headers, needed)
    UNION SELECT source, response_id, 4 FROM cells WHERE ragged
    UNION SELECT source, response_id, 5 FROM cells
    WHERE cell IS NOT NULL AND CASE
        WHEN header LIKE '%ID' THEN NOT regexp_full_match(cell, '-?\d+') OR try_cast(cell AS BIGINT) IS NULL
        WHEN NOT regexp_matches(header, 'NAME|ABBREVIATION|TYPE')
            THEN isfinite(try_cast(cell AS DOUBLE)) IS NOT TRUE END
)
SELECT source, response_id, run_date, league_id,
       ['unreadable', 'no_result_set', 'missing_header', 'ragged_row', 'bad_value'][min(fault)] AS reason
FROM faults JOIN responses USING (source, response_id)
GROUP BY source, response_id, run_date, league_id
