-- The fields of every delivered line, null where its quoting is broken.
SELECT file_name,
       line_no,
       CASE WHEN regexp_full_match(content || ',', '(("([^"]|"")*"|[^",]*),)*')
            THEN [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
                  FOR f IN regexp_extract_all(content || ',', '("([^"]|"")*"|[^",]*),', 1)]
       END AS fields
FROM (SELECT *,
             regexp_replace(if(line_no = 1, regexp_replace(line_text, '^\x{FEFF}', ''), line_text),
                            '\r$', '') AS content
      FROM export_csv_lines)
