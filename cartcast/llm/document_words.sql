-- Each document's words, as written and with A-Z lower-cased.
SELECT doc_id, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
       regexp_extract_all(
           translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[^\x20\x09-\x0D]+'
       ) AS lowered
FROM (SELECT doc_id, coalesce(text, '') AS body FROM documents)
