WITH responses AS (
    SELECT run_date, result_sets[1].headers AS headers
    FROM ${parsed_responses}
    WHERE source = 'stats' AND len(result_sets) > 0
), seen AS (
    SELECT header_name, min(run_date) AS first_seen
    FROM (SELECT run_date, unnest(headers) AS header_name FROM responses)
    WHERE header_name IS NOT NULL
    GROUP BY header_name
)
SELECT run_date, header_name, count(list_position(headers, header_name)) AS responses_with,
       count(*) - responses_with AS responses_without,
       count(DISTINCT list_position(headers, header_name)) AS distinct_positions, first_seen
FROM responses, seen
GROUP BY run_date, header_name, first_seen
