-- Store B's lower-cased names of at least eight code points, with their number of lines.
SELECT lower(item_name) AS name, count(DISTINCT (file_id, line_no)) AS lines
FROM receipt_lines_b
WHERE length(name) >= 8
GROUP BY name
