-- uses: csv_file_lines
SELECT * EXCLUDE (accepted) FROM csv_file_lines WHERE NOT accepted
