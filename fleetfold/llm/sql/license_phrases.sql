WITH phrases(phrase, label) AS (
    VALUES ('gnu general public license', 'gpl'), ('apache license', 'apache'),
           ('cc by', 'cc-by'), ('mit license', 'mit')
), texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS start FROM texts
), stretches AS (
    SELECT row_no, start, concat_ws(' ', word, lead(word, 1) OVER next, lead(word, 2) OVER next,
                                    lead(word, 3) OVER next, '') AS stretch
    FROM words
    WINDOW next AS (PARTITION BY row_no ORDER BY start)
), places AS (
    SELECT row_no, start, label FROM stretches JOIN phrases ON starts_with(stretch, phrase || ' ')
)
SELECT any_value(doc_id) AS doc_id, any_value(len(words)) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (row_no)
GROUP BY row_no
