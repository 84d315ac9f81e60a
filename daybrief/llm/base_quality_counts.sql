WITH split AS (
    SELECT row_number() OVER () AS row_id, doc_id, coalesce(text, '') AS whole,
           regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(whole, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM split
), runs AS (
    SELECT row_id, place,
           list(word) OVER (PARTITION BY row_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING) AS run
    FROM placed
), repeated AS (
    SELECT row_id, place FROM runs WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY row_id, run) > 1
), covered AS (
    SELECT row_id, count(DISTINCT place + step) AS n FROM repeated, range(8) AS steps(step) GROUP BY row_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_id)
