SELECT count(*) AS row_count,
       21 AS column_count,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_export)) AS duplicate_rows,
       count(row_id) - count(DISTINCT row_id) AS duplicate_row_ids,
       coalesce(sum(21 - filled), 0)::BIGINT AS missing_values,
       count(*) FILTER (filled < 21) AS incomplete_rows
FROM (SELECT row_id, len([cell FOR cell IN cells IF cell <> '']) AS filled
      FROM (SELECT row_id, [row_id::VARCHAR, *COLUMNS(* EXCLUDE (row_id))] AS cells
            FROM order_export))
