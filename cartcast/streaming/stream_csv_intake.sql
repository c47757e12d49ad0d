-- The ledger of export files.
-- uses: export_records
SELECT file_id, f.file_kind,
       CASE WHEN header IS NULL THEN 'empty' WHEN list_has_all(header, needed) THEN 'loaded'
            ELSE 'bad_header' END AS status,
       count(*) FILTER (fits) AS accepted, count(*) FILTER (NOT fits) AS rejected
FROM export_files f LEFT JOIN export_records USING (file_id) GROUP BY ALL
