-- Where the words of a licence key phrase stand one after the other.
WITH docs AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), places AS (
    SELECT doc_id, unnest(range(len(words))) AS place, unnest([
        CASE WHEN words[i + 1:i + 2] = ['cc', 'by'] THEN 'cc-by'
             WHEN words[i + 1:i + 3] = ['general', 'public', 'license'] THEN 'gpl'
             WHEN words[i + 1:i + 3] = ['all', 'rights', 'reserved'] THEN 'reserved' END
        FOR i IN range(len(words))]) AS label
    FROM docs
), found AS (
    SELECT doc_id, count(*) AS phrases, min(place) AS first_word, max(place) AS last_word,
           string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM places
    WHERE label IS NOT NULL
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(phrases, 0) AS n_base, first_word, last_word,
       coalesce(labels, '') AS base_labels
FROM docs LEFT JOIN found USING (doc_id)
