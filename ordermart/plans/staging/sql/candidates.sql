-- uses: parsed_lines
SELECT DISTINCT * FROM parsed_lines WHERE is_valid AND is_complete
