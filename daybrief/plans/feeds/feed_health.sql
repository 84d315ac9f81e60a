-- uses: parsed_responses
WITH answers AS (
    SELECT *, answer IS NOT NULL AND NOT is_good AS is_error, coalesce(len(entries), 0) AS n_entries,
           if(json_type(answer, '$.code') = 'VARCHAR', json_extract_string(answer, '$.code'), NULL) AS code,
           CASE WHEN json_type(answer, '$.totalResults') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN json_extract(answer, '$.totalResults')::DOUBLE END AS total
    FROM parsed_responses
)
SELECT report_id, (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date,
       count(*) FILTER (is_good) AS n_good, count(*) FILTER (is_error) AS n_errors,
       count(*) FILTER (answer IS NULL) AS n_unreadable,
       count(*) FILTER (is_good AND n_entries = 0) AS n_empty,
       count(*) FILTER (is_good AND total > n_entries) AS n_partial,
       arg_max_null(code, response_id) FILTER (is_error) AS last_error
FROM answers
GROUP BY report_id, fetch_date
