-- uses: due_on_run_date
WITH lists AS (
    SELECT *, [lower(regexp_extract(entry, '(?s)[^\t-\r\x1c-\x1f\x85\pZ](.*[^\t-\r\x1c-\x1f\x85\pZ])?'))
               FOR entry IN string_split(recipients, ',')] AS entries,
           [entry FOR entry IN entries IF entry <> ''] AS addresses
    FROM due_on_run_date
)
SELECT report_id, address, report_date, list_position(addresses, address)::INTEGER AS position,
       regexp_full_match(address, '[^@\t-\r\x1c-\x1f\x85\pZ]+@[^@\t-\r\x1c-\x1f\x85\pZ]+') AS valid, subject
FROM (SELECT *, unnest(list_distinct(addresses)) AS address FROM lists)
