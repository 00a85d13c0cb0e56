-- uses: matched_lines
SELECT * FROM matched_lines WHERE COLUMNS('_key$') IS NOT NULL
