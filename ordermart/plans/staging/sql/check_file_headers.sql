-- uses: file_headers
SELECT file_name,
       coalesce(array_to_string([r FOR r IN required IF NOT list_contains(header, r)], ','), '')
           AS missing_headers,
       len([h FOR h IN header IF h <> '' AND NOT list_contains(required, h)])::INTEGER
           AS extra_count,
       list_sort([h FOR h IN header IF list_contains(required, h)]) = list_sort(required)
           AS accepted,
       header = required AS in_order,
       data_lines
FROM file_headers
