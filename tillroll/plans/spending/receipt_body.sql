-- The body elements of each store A file, once per file.
SELECT file_id, (generate_subscripts(body, 1) - 1)::INT AS line_no, unnest(body) AS line
FROM (SELECT DISTINCT ON (file_id) file_id, body FROM receipts_a)
